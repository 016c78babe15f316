"""Domain-agnostic DataFrame operators for keys, history tracking, rules and joins."""
