"""Jobs that load the warehouse: bronze, silver, gold, the summary and end-to-end runs."""
