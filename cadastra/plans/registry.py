"""Inputs of the registry jobs: raw tables and the silver views derived from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cadastra.operators.cleaning import name_columns
from cadastra.plans import silver
from cadastra.sources.layers import LayerStore
from cadastra.sources.parquet import path_exists
from cadastra.tables import (
    ACTIVITY_CODES,
    COMPANIES,
    COUNTRIES,
    ESTABLISHMENT_COLUMNS,
    ESTABLISHMENTS,
    LEGAL_NATURES,
    MUNICIPALITIES,
    PARTNERS,
    QUALIFICATIONS,
    RAW_TABLES,
    STATUS_REASONS,
    TableSpec,
)

UPDATES_NAME = "establishment_updates"
LIVES_NAME = "establishment_lives"
CORPORATE_PARTNERS_NAME = "corporate_partners"


@dataclass(frozen=True)
class RawTables:
    """Raw registry tables stored as Parquet, one ``<root>/<name><extension>``
    each, every column text.

    The silver views are lazy plans over the raw tables: nothing is cached, so
    each job reads only the columns it needs.
    """

    spark: SparkSession
    root: str
    extension: str = ".parquet"

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}{self.extension}")

    def raw_spec(self, spec: TableSpec) -> DataFrame:
        return self.raw(spec.name)

    # Raw tables
    def establishments(self) -> DataFrame:
        return self.raw_spec(ESTABLISHMENTS)

    def updates(self) -> DataFrame:
        return self.raw(UPDATES_NAME)

    def companies(self) -> DataFrame:
        return self.raw_spec(COMPANIES)

    def partners(self) -> DataFrame:
        return self.raw_spec(PARTNERS)

    def establishment_lives(self) -> DataFrame:
        """Openings and closures of establishments, without their other columns."""
        return self.raw(LIVES_NAME)

    # Silver views
    def valid_establishments(self) -> DataFrame:
        return silver.clean_establishments(self.establishments())

    def valid_updates(self) -> DataFrame:
        return silver.clean_establishments(self.updates())

    def validated_establishments(self) -> DataFrame:
        return silver.validate_establishments(self.establishments())

    def validated_updates(self) -> DataFrame:
        return silver.validate_establishments(self.updates())

    def silver_companies(self) -> DataFrame:
        return silver.clean_companies(self.companies())

    def company_roots(self) -> DataFrame:
        return silver.company_roots(self.companies())

    def silver_partners(self) -> DataFrame:
        return silver.clean_partners(self.partners())

    def silver_corporate_partners(self) -> DataFrame:
        """All partners, those of the separately kept company groups included."""
        return self.silver_partners().unionByName(silver.clean_partners(self.raw(CORPORATE_PARTNERS_NAME)))

    def silver_lookup(self, spec: TableSpec) -> DataFrame:
        if spec is ACTIVITY_CODES:
            return silver.clean_activities(self.raw_spec(spec), spec)
        return silver.clean_lookup(self.raw_spec(spec), spec)

    def silver_activities(self) -> DataFrame:
        return self.silver_lookup(ACTIVITY_CODES)

    def silver_municipalities(self) -> DataFrame:
        return self.silver_lookup(MUNICIPALITIES)

    def silver_reasons(self) -> DataFrame:
        return self.silver_lookup(STATUS_REASONS)

    def silver_countries(self) -> DataFrame:
        return self.silver_lookup(COUNTRIES)

    def silver_roles(self) -> DataFrame:
        return self.silver_lookup(QUALIFICATIONS)

    def silver_legal_natures(self) -> DataFrame:
        return self.silver_lookup(LEGAL_NATURES)


class LayeredTables(RawTables):
    """The same inputs read from written layers: bronze for raw text and
    silver where it exists, so reports skip re-validating raw rows.

    ``updates_root`` holds a later extract's and other separate raw tables as Parquet (as for
    ``RawTables``); validation and version choice need the raw text, so those
    views still start from bronze.
    """

    def __init__(self, spark: SparkSession, store: LayerStore, updates_root: str | None = None):
        object.__setattr__(self, "spark", spark)
        object.__setattr__(self, "root", updates_root or "")
        object.__setattr__(self, "extension", ".parquet")
        object.__setattr__(self, "store", store)

    def raw(self, name: str) -> DataFrame:
        if name in (UPDATES_NAME, LIVES_NAME, CORPORATE_PARTNERS_NAME):
            return super().raw(name)
        columns = next(s.columns for s in RAW_TABLES if s.name == name)
        return name_columns(self.store.read(self.spark, "bronze", name), columns)

    def _silver(self, name: str) -> DataFrame | None:
        path = self.store.path("silver", name)
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def valid_establishments(self) -> DataFrame:
        df = self._silver(ESTABLISHMENTS.name)
        return super().valid_establishments() if df is None else df.select(*ESTABLISHMENT_COLUMNS)

    def silver_companies(self) -> DataFrame:
        df = self._silver(COMPANIES.name)
        return super().silver_companies() if df is None else df

    def company_roots(self) -> DataFrame:
        return self.silver_companies().select("cnpj")

    def silver_partners(self) -> DataFrame:
        df = self._silver(PARTNERS.name)
        return super().silver_partners() if df is None else df

    def silver_lookup(self, spec: TableSpec) -> DataFrame:
        df = self._silver(spec.name)
        return super().silver_lookup(spec) if df is None else df
