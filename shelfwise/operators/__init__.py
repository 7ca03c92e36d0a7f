"""DataFrame -> DataFrame steps shared by the load pipelines and analyses."""
