"""standin: shareable stand-ins for sensitive tables, built on Apache Spark.

The library profiles each column of a source table into safe aggregates (rare
values suppressed, counts rounded), reviews those profiles for leaked
identifiers, and generates any number of repeatable rows from a profile alone.
Everything is expressed as DataFrame operations so that Catalyst plans the
work and it scales out with the cluster.

Sub-packages:

* ``functions`` - column builders: keyed random draws, random strings from
  alphabets and regular expressions, age and code derivations.
* ``operators`` - DataFrame to DataFrame steps: reshaping, kind inference,
  profiling, weighted sampling, generation, disclosure review, comparison.
* ``sources`` - reading, writing, releasing, publishing and migrating tables.
* ``plans`` - end-to-end jobs (profile a dataset, review and release it,
  generate stand-ins, check them) and the hospital-episode preset.
"""

__version__ = "0.1.0"
