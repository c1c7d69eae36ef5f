"""Column functions: typing, text, dates, calendars and distances."""
