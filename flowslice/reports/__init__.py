"""Cell, user, mobility and data quality reports, implemented as plain DataFrame functions."""
