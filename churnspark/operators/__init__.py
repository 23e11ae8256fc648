"""DataFrame-to-DataFrame operators of the churn lifecycle."""
