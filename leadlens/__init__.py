"""PySpark conversion models and supporting data pipelines for insurance and loan marketing."""

__version__ = "0.1.0"
