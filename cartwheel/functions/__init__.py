"""Column expressions shared by the jobs: calendar text, typed values, labels, scores."""
