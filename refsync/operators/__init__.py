"""DataFrame operators: mapping, comparison, checks, histories, accounts and geometry."""
