"""Column builders and SQL functions shared by the reports and jobs."""
