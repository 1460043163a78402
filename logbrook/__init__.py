"""logbrook: Spark jobs for message-log archives, landed text files and access logs.

The package turns an archive of topic records (the envelope a topic reader
receives: topic, partition, offset, key, value, timestamp, headers), consumer
group commits and raw landed files into DataFrames and tables, with the same
operators for batch tables and Structured Streaming.

Layout:

* ``sources``   reading topic tables, landed files and Kafka option maps
* ``sinks``     publishing records to topic tables and echo outputs
* ``functions`` column expressions: UTF-8 decoding, Java-style splitting,
                access-line parsing, IPv4 numbers, normalised words
* ``operators`` reusable DataFrame operators: deduplication, keyed and
                windowed counts, top-n, dense numbering, sessions, range
                attribution, merges, PageRank
* ``plans``     the named jobs, each a function of (spark, data_dir)
* ``streaming`` Structured Streaming jobs with checkpointed progress
"""

__version__ = "0.1.0"
