"""Predict outpatient no-shows and select patients for reminder calls with Apache Spark."""
