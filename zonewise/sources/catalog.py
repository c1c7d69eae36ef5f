"""Datasets by name.

A :class:`Catalog` maps a dataset name to its format, location and reader or
writer options, so jobs never hard-code paths: they read and write names, and
the root of every location is a parameter. Building a catalog has no side
effects; directories appear only when a dataset is written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonewise.sources.schemas import CARRIER_SNAPSHOTS_DDL, LANDING_SCHEMAS


@dataclass(frozen=True)
class DatasetLink:
    """Where a dataset lives and how to read or write it."""

    format: str
    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    schema: StructType | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format(self.format).options(**dict(self.options))
        if self.schema is None:
            return reader.load(self.path)
        if self.format == "csv":
            return declared_columns(reader.load(self.path), self.schema)
        if self.format == "xml":
            return blank_as_null(reader.schema(self.schema).load(self.path))
        return reader.schema(self.schema).load(self.path)

    def write(
        self,
        df: DataFrame,
        mode: str = "overwrite",
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> None:
        writer = df.write.format(self.format).mode(mode).options(**dict(self.options))
        if options:
            writer = writer.options(**dict(options))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path)


def declared_columns(text: DataFrame, schema: StructType) -> DataFrame:
    """The columns of ``schema``, found by the names in the header, in any order there."""
    return text.select(*(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields))


def blank_as_null(text: DataFrame) -> DataFrame:
    """NULL for text values that are empty or only white space."""
    return text.select(*(F.when(F.regexp_like(name, F.lit(r"[^ \t\r\n]")), F.col(name)).alias(name) for name in text.columns))


class UnknownDatasetError(KeyError):
    """Raised for a dataset name the catalog does not know."""

    def __init__(self, name: str, known: Sequence[str]):
        super().__init__(f"unknown dataset {name!r}; known datasets: {', '.join(sorted(known))}")
        self.name = name


class Catalog:
    """An immutable mapping of dataset names to :class:`DatasetLink` entries."""

    def __init__(self, links: Mapping[str, DatasetLink]):
        self._links = dict(links)

    def __contains__(self, name: str) -> bool:
        return name in self._links

    def names(self) -> list[str]:
        return sorted(self._links)

    def link(self, name: str) -> DatasetLink:
        try:
            return self._links[name]
        except KeyError:
            raise UnknownDatasetError(name, list(self._links)) from None

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return self.link(name).read(spark)

    def write(self, df: DataFrame, name: str, mode: str = "overwrite", **kwargs) -> None:
        self.link(name).write(df, mode=mode, **kwargs)

    def exists(self, spark: SparkSession, name: str) -> bool:
        """True if a dataset has been written."""
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.link(name).path)
        return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def with_links(self, **links: DatasetLink) -> "Catalog":
        return Catalog({**self._links, **links})


# Reader options for landing text: a header line that must be the same in all files,
# no type inference, and quotes inside quoted values written twice.
LANDING_TEXT_OPTIONS = {"header": "true", "inferSchema": "false", "enforceSchema": "false", "escape": '"'}


# Reader options for landing XML: text keeps its outer white space.
LANDING_XML_OPTIONS = {"rowTag": "row", "ignoreSurroundingSpaces": "false", "inferSchema": "false"}


def zone_catalog(root: str, landing_format: str = "csv") -> Catalog:
    """The flight and customer datasets of one data root, laid out in three zones.

    ``root/landing`` holds raw files as delivered (delimited text with a header
    by default, read with declared all-string schemas), ``root/clean`` the typed
    Parquet datasets and ``root/business`` the enriched master table.
    """
    root = root.rstrip("/")
    landing_options = LANDING_TEXT_OPTIONS if landing_format == "csv" else {}
    links = {
        name: DatasetLink(landing_format, f"{root}/landing/{name}", landing_options, LANDING_SCHEMAS[name])
        for name in ("raw_flights", "raw_airports", "raw_carriers")
    }
    for name in ("clean_flights", "clean_airports", "clean_carriers", "clean_flights_by_year", "quarantined_flights"):
        links[name] = DatasetLink("parquet", f"{root}/clean/{name}")
    landing = LANDING_SCHEMAS["customer_contracts"]
    links["customer_contracts"] = DatasetLink(landing_format, f"{root}/landing/customer_contracts", landing_options, landing)
    links["clean_customer_contracts"] = DatasetLink("parquet", f"{root}/clean/customer_contracts")
    links["province_dimension"] = DatasetLink("parquet", f"{root}/business/province_dimension")
    links["contracts_by_province"] = DatasetLink("parquet", f"{root}/business/contracts_by_province")
    links["keyed_customer_contracts"] = DatasetLink("parquet", f"{root}/clean/keyed_customer_contracts")
    links["carrier_snapshots"] = DatasetLink(
        "parquet", f"{root}/clean/carrier_snapshots", {}, StructType.fromDDL(CARRIER_SNAPSHOTS_DDL)
    )
    for name in ("master_flights", "flight_reports", "flight_delay_features", "customer_features", "carrier_history", "delay_summaries", "master_flights_by_year"):
        links[name] = DatasetLink("parquet", f"{root}/business/{name}")
    return Catalog(links)


def table_catalog(root: str, names: Sequence[str]) -> Catalog:
    """Parquet tables stored as ``root/<name>.parquet``, landing ones with declared schemas."""
    root = root.rstrip("/")
    return Catalog(
        {name: DatasetLink("parquet", f"{root}/{name}.parquet", {}, LANDING_SCHEMAS.get(name)) for name in names}
    )
