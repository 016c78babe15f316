"""Reports and audits over the star schema, read from stored tables or derived from raw feeds."""
