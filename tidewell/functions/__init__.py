"""Column expressions that read text, numbers, dates, markup and addresses. None of them starts a job."""
