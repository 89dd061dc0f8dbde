"""Fleet telemetry analytics on Spark.

Raw vehicle signal events become typed samples, ignition state intervals, and the
trip and stop reports built on them, each as a DataFrame plan over the whole fleet.
"""

__version__ = "0.1.0"
