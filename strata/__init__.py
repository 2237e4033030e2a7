"""strata: a Spark-native retail sales warehouse.

Raw CRM and ERP extracts are loaded into a bronze layer, cleansed into a
silver layer, modelled as a gold star schema (two dimensions and one fact)
and checked by declarative data-quality rules.  Every step is a lazy
DataFrame transformation built from Spark's own expressions; only the
loaders write to storage.
"""

from strata.config import AS_OF, build_session

__all__ = ["AS_OF", "build_session"]
