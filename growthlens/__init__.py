"""Spark jobs for child anthropometry and 3D body-scan data.

The package turns a scan catalog (persons, scans, artifacts, measurements, model
results, raw depth captures and skeleton files) into evaluation reports, growth
z-scores, training datasets and geometric measurements.  Every job is a function
from DataFrames to a DataFrame; the ``plans`` modules wire those functions to the
tables of a catalog folder.
"""

__version__ = "0.1.0"
