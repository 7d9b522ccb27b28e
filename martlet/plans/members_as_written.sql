-- Every members row with its columns as written.
SELECT * FROM members
