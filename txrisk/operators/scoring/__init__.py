"""Model scoring, risk decisions and scorecard audits."""
