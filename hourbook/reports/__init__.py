"""Client, contract and staff reports computed directly from the timesheets."""
