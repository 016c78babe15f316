"""Ad-hoc queries over the gold tables, in SQL or natural language."""
