"""Load pipelines and analyses composed from operators, sources and sinks."""
