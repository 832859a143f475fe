"""Customer segmentation for retail invoice lines, built on PySpark."""

__version__ = "0.1.0"
