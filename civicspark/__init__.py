"""civicspark: electoral, demographic and outreach analytics as Spark DataFrame jobs.

Subpackages:

* ``functions``  column expressions (exact rounding, text cleanup, date parsing,
  trigram similarity, polygon geometry);
* ``sources``    readers and writers (warehouse tables, text exports, census payloads,
  boundary files);
* ``operators``  DataFrame -> DataFrame building blocks grouped by subject;
* ``plans``      end-to-end jobs over a folder of warehouse tables;
* ``streaming``  incremental tallies over tables read as streams.
"""

__version__ = "0.1.0"
