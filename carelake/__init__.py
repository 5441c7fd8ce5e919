"""Health programme analytics on Spark: data marts, monitoring, surveillance, record linkage, risk models and NLP."""

__version__ = "0.1.0"
