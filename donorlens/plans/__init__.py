"""Domain jobs built from the operators: the two warehouse tables, reports,
analytics, audits, history and refreshes."""
