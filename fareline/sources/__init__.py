"""Sources and sinks: topic-shaped message tables and the metrics table.

Topics are read as rows of ``(key, value, timestamp, partition, offset)``, the
shape of a Kafka source, so files, a catalog table or a live Kafka stream can
stand behind the same decoders.
"""
