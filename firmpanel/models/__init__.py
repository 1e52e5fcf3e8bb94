"""Predictive models on the study panel, fitted with MLlib on all rows and scored in the JVM."""
