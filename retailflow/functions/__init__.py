"""Column expressions shared by the reports: money, calendar, statuses, strings."""
