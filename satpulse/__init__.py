"""satpulse: Spark jobs for spacecraft telemetry.

Raw samples (one nested record per received reading) are parsed once into
canonical telemetry, summarised into altitude, 15-minute speed and hourly
temperature marts, checked against alert rules, and turned into alert
messages.  Every operator is a DataFrame -> DataFrame function built from
Spark expressions; jobs in :mod:`satpulse.plans` read tables from a folder
and write their outputs.
"""

__version__ = "0.1.0"
