"""Plans of the medallion layers, dashboard queries, audits, text and model jobs."""
