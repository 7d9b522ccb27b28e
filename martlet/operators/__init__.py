"""DataFrame operators: monthly aggregates, dimension joins, streaks and term statistics."""
