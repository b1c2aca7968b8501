"""fundcast: Spark jobs that load crowdfunded microloan data, report on it and
predict which loans will expire unfunded.

Sub-packages:

* ``sources``   - readers and writers for the raw JSON inputs and the stored tables
* ``functions`` - column expressions shared by the jobs (tokenizing, parsing, geo)
* ``operators`` - DataFrame -> DataFrame building blocks (reports, ingest, features,
  text models, neighbours, classifiers, metrics)
* ``plans``     - whole jobs that read a folder of tables and return one result
* ``streaming`` - Structured Streaming versions of the load
"""

__version__ = "0.1.0"
