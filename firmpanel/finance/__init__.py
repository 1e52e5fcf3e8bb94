"""Financial measures and study datasets built from the statement cohort."""
