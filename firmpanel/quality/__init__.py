"""Data quality audits of the inputs and of the rows kept or dropped during preprocessing."""
