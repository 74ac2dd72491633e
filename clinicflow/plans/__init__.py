"""The clinic's queries as DataFrame plans, grouped by business area."""
