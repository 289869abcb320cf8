"""Models trained on the import records.

Records are aggregated first, and training and scoring run on Spark over those aggregates. Only model
parameters are collected to the driver.
"""
