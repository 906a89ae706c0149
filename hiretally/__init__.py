"""Job-advert tracking analytics on PySpark: from raw events to an hourly warehouse and reports."""

__version__ = "0.1.0"
