"""Statistical models of speed, sign-ups and demand.

Spark aggregates the exports into the summary statistics each model needs. Only these aggregates are
collected to the driver for fitting, and their size depends on the model, never on the data volume.
"""
