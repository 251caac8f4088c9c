"""spindle: analytics jobs over comments, page views, weather, web logs, graphs,
purchases, message streams and colour/temperature models, written as Spark
DataFrame plans.

Layout:
  sources/    readers and writers (text, CSV, JSON, Parquet, catalog tables)
  functions/  column-expression builders (tokenizers, log grammar, colour spaces)
  operators/  reusable DataFrame operators (top-per-group, medians, BFS, upsert)
  plans/      end-to-end jobs, one function per job
  streaming/  Structured Streaming jobs
  ml/         MLlib pipelines and metrics
"""

__all__ = ["session"]
