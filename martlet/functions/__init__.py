"""Column expressions shared by the marts and the text jobs."""
