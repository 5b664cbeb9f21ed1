"""Reports on lead demographics, budgets and acquisition trends."""
