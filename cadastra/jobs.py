"""Every registry job as a function of ``(spark, root)``.

``root`` is a folder holding the raw tables as ``<name>.parquet``; each job
derives the silver views it needs from them and returns a lazy DataFrame, or
(for jobs that write tables) the rows describing what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadastra.plans import (
    activities,
    companies,
    gold,
    layers,
    model,
    partners,
    quality,
    states,
    survival,
    timeline,
    versions,
)
from cadastra.plans.registry import RawTables
from cadastra.sources.layers import LayerStore
from cadastra.sources.work import work_folder
from cadastra.tables import (
    ACTIVITY_CODES,
    COUNTRIES,
    MUNICIPALITIES,
    QUALIFICATIONS,
    STATUS_REASONS,
)


# Silver tables

def refresh_silver_establishments(spark: SparkSession, root: str) -> DataFrame:
    """Silver establishments: raw rows passing every rule, typed, repeats kept."""
    return RawTables(spark, root).valid_establishments()


def refresh_silver_companies(spark: SparkSession, root: str) -> DataFrame:
    """Silver companies: validated, one row per root by a fixed rule, capital parsed."""
    return RawTables(spark, root).silver_companies()


def refresh_silver_activities(spark: SparkSession, root: str) -> DataFrame:
    """Silver activities: one row per code, accents folded from the description."""
    return RawTables(spark, root).silver_activities()


def refresh_silver_municipalities(spark: SparkSession, root: str) -> DataFrame:
    """Silver municipalities: one row per code, the smallest description."""
    return RawTables(spark, root).silver_municipalities()


def refresh_silver_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Silver status reasons: one row per code, the smallest description."""
    return RawTables(spark, root).silver_reasons()


def refresh_silver_countries(spark: SparkSession, root: str) -> DataFrame:
    """Silver countries: one row per code, the smallest description."""
    return RawTables(spark, root).silver_countries()


def refresh_silver_roles(spark: SparkSession, root: str) -> DataFrame:
    """Silver partner roles: one row per code, the smallest description."""
    return RawTables(spark, root).silver_roles()


def refresh_silver_legal_natures(spark: SparkSession, root: str) -> DataFrame:
    """Silver legal forms: one row per code, the smallest description."""
    return RawTables(spark, root).silver_legal_natures()


def refresh_silver_partners(spark: SparkSession, root: str) -> DataFrame:
    """Silver partners: exact repeats dropped, entry date and age band typed."""
    return RawTables(spark, root).silver_partners()


# Gold marts

def count_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Establishments per registration status and raw municipality code."""
    return gold.count_by_status(RawTables(spark, root).valid_establishments())


def openings_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Establishments per opening month and municipality with its name; codes missing from the
    lookup are left out.
    """
    t = RawTables(spark, root)
    return gold.openings_by_month(t.valid_establishments(), t.silver_municipalities())


def count_by_activity(spark: SparkSession, root: str) -> DataFrame:
    """Establishments per main activity and municipality with the folded activity description;
    unknown activities are left out.
    """
    t = RawTables(spark, root)
    return gold.count_by_activity(t.valid_establishments(), t.silver_activities())


def count_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Establishments per ``uf`` as stored, so ``sp`` and ``SP`` are two rows."""
    return gold.count_by_state(RawTables(spark, root).valid_establishments())


def count_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    """Establishments per stored state and municipality with its name."""
    t = RawTables(spark, root)
    return gold.count_by_municipality(t.valid_establishments(), t.silver_municipalities())


# State reports

def active_establishments_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Active establishments per state and their share of the state's rows."""
    return states.active_establishments_by_state(RawTables(spark, root).valid_establishments())


def active_companies_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Distinct company roots with an active establishment, per state."""
    return states.active_companies_by_state(RawTables(spark, root).valid_establishments())


def companies_in_operation(spark: SparkSession, root: str) -> DataFrame:
    """One row: distinct companies, those with an active establishment, and the row counts
    behind them.
    """
    return states.companies_in_operation(RawTables(spark, root).valid_establishments())


def top_activities_by_state(spark: SparkSession, root: str) -> DataFrame:
    """The ten main activities with most active establishments per state."""
    t = RawTables(spark, root)
    return states.top_activities_by_state(t.valid_establishments(), t.silver_activities())


def municipality_rank_in_state(spark: SparkSession, root: str) -> DataFrame:
    """Municipalities ranked by valid establishments within their state, ties sharing a rank,
    with each one's share of the state.
    """
    t = RawTables(spark, root)
    return states.municipality_rank_in_state(t.valid_establishments(), t.silver_municipalities())


def status_by_state_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One column per status description, counts per state; unknown statuses count as closed
    (``baixada``).
    """
    return states.status_by_state_pivot(RawTables(spark, root).valid_establishments())


def establishments_cube_state_status(spark: SparkSession, root: str) -> DataFrame:
    """Counts per (state, status) with subtotals per state, per status and overall."""
    return states.establishments_cube_state_status(RawTables(spark, root).valid_establishments())


def activity_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Each main activity's share of its state's valid establishments."""
    return states.activity_share_by_state(RawTables(spark, root).valid_establishments())


def state_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Herfindahl index of each state's establishments over its municipalities, the top
    municipality's share and its code (smallest code on ties).
    """
    return states.state_concentration(RawTables(spark, root).valid_establishments())


def contact_quality_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Rows per state with a usable postal code, phone and e-mail."""
    return states.contact_quality_by_state(RawTables(spark, root).valid_establishments())


def special_status_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Establishments under a special status per state, how many carry a parsed date for it,
    and the latest such date.
    """
    return states.special_status_by_state(RawTables(spark, root).valid_establishments())


def approx_distinct_companies_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Exact rows and approximate distinct company roots per state."""
    return states.approx_distinct_companies_by_state(RawTables(spark, root).valid_establishments())


def age_quantiles_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of active establishments' age in days per state."""
    return states.age_quantiles_by_state(RawTables(spark, root).valid_establishments())


# Activities

def secondary_activity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid establishments listing each secondary activity, with its folded description (NULL
    for codes missing from the lookup).
    """
    t = RawTables(spark, root)
    return activities.secondary_activity_counts(t.valid_establishments(), t.silver_activities())


def activity_pairs(spark: SparkSession, root: str) -> DataFrame:
    """How often each main activity is combined with each other secondary one."""
    return activities.activity_pairs(RawTables(spark, root).valid_establishments())


def active_companies_by_activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct companies and rows with an active establishment per main activity."""
    t = RawTables(spark, root)
    return activities.active_companies_by_activity(t.valid_establishments(), t.silver_activities())


def openings_by_activity_year(spark: SparkSession, root: str) -> DataFrame:
    """Openings per main activity and year, ranked within the year (ties share)."""
    return activities.openings_by_activity_year(RawTables(spark, root).valid_establishments())


def lifetime_of_closed_by_activity(spark: SparkSession, root: str) -> DataFrame:
    """Exact lifetime statistics, in days from opening to closure, of closed establishments per
    main activity.
    """
    return activities.lifetime_of_closed_by_activity(RawTables(spark, root).valid_establishments())


# Time series

def closures_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Closed establishments per month of their status date and state."""
    return timeline.closures_by_month(RawTables(spark, root).valid_establishments())


def net_openings_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Openings, closures and their difference per calendar month."""
    return timeline.net_openings_by_month(RawTables(spark, root).valid_establishments())


def cumulative_openings_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Openings per state and month with the running total up to that month."""
    return timeline.cumulative_openings_by_state(RawTables(spark, root).valid_establishments())


def openings_growth_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change in openings per state; the previous year is found by value, not by
    position, so gaps between years count as 0.
    """
    return timeline.openings_growth_by_state(RawTables(spark, root).valid_establishments())


def rolling_openings_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    """Openings per municipality and month, with the total over that month and the eleven calendar
    months before it.
    """
    return timeline.rolling_openings_by_municipality(RawTables(spark, root).valid_establishments())


def opening_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Share of all openings falling in each calendar month."""
    return timeline.opening_seasonality(RawTables(spark, root).valid_establishments())


def cohort_survival_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Share of each year's openings that are still active, per state."""
    return timeline.cohort_survival_by_state(RawTables(spark, root).valid_establishments())


def suspect_dates(spark: SparkSession, root: str) -> DataFrame:
    """Valid establishments opened after the extract date or with a status dated before their
    opening, one row per distinct key and date pair.
    """
    return timeline.suspect_dates(RawTables(spark, root).valid_establishments())


def companies_in_operation_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Establishments and companies in operation at the end of each month, per state and in the
    whole country (``all``).
    """
    return timeline.in_operation_by_month(latest_establishment_version(spark, root))


# Survival

def closure_survival_curves(spark: SparkSession, root: str) -> DataFrame:
    """The share of establishments still open after each number of days, per activity and state."""
    return survival.survival_curves(survival.life_spans(RawTables(spark, root).establishment_lives()))


def closure_within_a_year(spark: SparkSession, root: str) -> DataFrame:
    """Train the hazard model and give each open establishment's chance to close within a year."""
    spans = survival.life_spans(RawTables(spark, root).establishment_lives())
    return survival.closure_within_a_year(survival.train_hazard_model(spans), spans)


# Companies

def company_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Per company root: distinct establishments, head offices, branches and active ones, and
    the distinct states and municipalities it spans.
    """
    return companies.company_footprint(RawTables(spark, root).valid_establishments())


def largest_chains(spark: SparkSession, root: str) -> DataFrame:
    """The 100 companies by distinct active establishments, with legal names."""
    t = RawTables(spark, root)
    return companies.largest_chains(t.valid_establishments(), t.silver_companies())


def companies_by_legal_nature(spark: SparkSession, root: str) -> DataFrame:
    """Companies and share capital per legal form, with its description."""
    t = RawTables(spark, root)
    return companies.companies_by_legal_nature(t.silver_companies(), t.silver_legal_natures())


def capital_by_size_class(spark: SparkSession, root: str) -> DataFrame:
    """Share-capital statistics per size class."""
    return companies.capital_by_size_class(RawTables(spark, root).silver_companies())


def capital_quantiles_by_legal_nature(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of share capital per legal form."""
    return companies.capital_quantiles_by_legal_nature(RawTables(spark, root).silver_companies())


def company_size_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Companies per head-office state and size class."""
    t = RawTables(spark, root)
    return companies.company_size_by_state(t.silver_companies(), t.valid_establishments())


def individual_entrepreneurs_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Share of individual entrepreneurs among companies with an active head office, per state."""
    t = RawTables(spark, root)
    return companies.individual_entrepreneurs_by_state(t.silver_companies(), t.valid_establishments())


def capital_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Total and mean share capital of companies per state of their active head office."""
    t = RawTables(spark, root)
    return companies.capital_by_state(t.silver_companies(), t.valid_establishments())


def closed_companies(spark: SparkSession, root: str) -> DataFrame:
    """Companies all of whose valid establishments are closed, with the date of the last closure."""
    return companies.closed_companies(RawTables(spark, root).valid_establishments())


def similar_company_names(spark: SparkSession, root: str) -> DataFrame:
    """Groups of distinct company roots whose legal names normalise to the same key, with the
    roots listed ascending.
    """
    return companies.similar_company_names(RawTables(spark, root).silver_companies())


def near_equal_company_names(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of legal names that a single slip of the pen turns into each other."""
    return companies.near_equal_company_names(RawTables(spark, root).silver_companies())


def email_domains(spark: SparkSession, root: str) -> DataFrame:
    """Valid establishments and distinct companies per e-mail domain."""
    return companies.email_domains(RawTables(spark, root).valid_establishments())


# Partners

def partners_per_company(spark: SparkSession, root: str) -> DataFrame:
    """Partners of every silver company by kind; counts are 0, never NULL."""
    t = RawTables(spark, root)
    return partners.partners_per_company(t.silver_companies(), t.silver_partners())


def partners_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Partner rows and distinct companies per role, with the role's description."""
    t = RawTables(spark, root)
    return partners.partners_by_role(t.silver_partners(), t.silver_roles())


def serial_partners(spark: SparkSession, root: str) -> DataFrame:
    """Partner identities sitting in five or more companies."""
    return partners.serial_partners(RawTables(spark, root).silver_partners())


def partner_age_bands_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Person partners per age band and state of the company's head office."""
    t = RawTables(spark, root)
    return partners.partner_age_bands_by_state(t.silver_partners(), t.valid_establishments())


def partner_entries_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Partner entries per year of entry (NULL when undated) and partner kind."""
    return partners.partner_entries_by_year(RawTables(spark, root).silver_partners())


def foreign_partners_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Foreign partners and their companies per country, with its name."""
    t = RawTables(spark, root)
    return partners.foreign_partners_by_country(t.silver_partners(), t.silver_countries())


def corporate_holders(spark: SparkSession, root: str) -> DataFrame:
    """The 100 company partners by the number of companies they sit in, with how many of
    those companies are active.
    """
    t = RawTables(spark, root)
    return partners.corporate_holders(t.silver_partners(), t.valid_establishments())


def company_groups(spark: SparkSession, root: str) -> DataFrame:
    """Companies grouped into networks joined by shared partners or stakes."""
    return partners.company_groups(spark, RawTables(spark, root).silver_partners())


def ownership_chains(spark: SparkSession, root: str) -> DataFrame:
    """For each company, every corporate owner above it, at its shortest depth, and whether
    that owner is an ultimate owner (has no corporate partner).
    """
    return partners.ownership_chains(spark, RawTables(spark, root).silver_partners())


def ownership_circles(spark: SparkSession, root: str) -> DataFrame:
    """Companies that own each other in a circle, and every company's ultimate owners."""
    return partners.ownership_circles(spark, RawTables(spark, root).silver_corporate_partners())


# Data quality

def establishment_rejection_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw establishment rows by the first silver rule they fail, plus 'kept'."""
    return quality.establishment_rejection_counts(RawTables(spark, root).establishments())


def quarantine_rejected_establishments(spark: SparkSession, root: str) -> DataFrame:
    """Every raw establishment row the silver rules reject, unchanged, with the first rule it
    fails.
    """
    return quality.quarantine_rejected_establishments(RawTables(spark, root).establishments())


def company_rejection_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw company rows rejected by each rule, lost as duplicates and kept, plus kept rows
    whose capital does not parse.
    """
    return quality.company_rejection_counts(RawTables(spark, root).companies())


def check_digit_errors(spark: SparkSession, root: str) -> DataFrame:
    """Establishment numbers whose check digits break the modulo-11 rule or whose parts are not
    8, 4 and 2 digits, with the expected digits.
    """
    return quality.check_digit_errors(RawTables(spark, root).establishments())


def repeated_establishment_keys(spark: SparkSession, root: str) -> DataFrame:
    """Establishment keys held by several raw rows, with the number of distinct versions among
    them (NULL equal to NULL).
    """
    return quality.repeated_establishment_keys(RawTables(spark, root).establishments())


def orphan_municipality_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes used by valid establishments that the raw lookup lacks, with the rows using them;
    the facts are counted per code before the anti-join.
    """
    t = RawTables(spark, root)
    return quality.orphan_codes(t.valid_establishments(), t.raw_spec(MUNICIPALITIES), "cod_municipio")


def orphan_activity_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes used by valid establishments that the raw lookup lacks, with the rows using them;
    the facts are counted per code before the anti-join.
    """
    t = RawTables(spark, root)
    return quality.orphan_codes(t.valid_establishments(), t.raw_spec(ACTIVITY_CODES), "cod_cnaes")


def establishments_without_company(spark: SparkSession, root: str) -> DataFrame:
    """Company roots with valid establishments but no silver company."""
    t = RawTables(spark, root)
    return quality.establishments_without_company(t.valid_establishments(), t.silver_companies())


def companies_without_establishment(spark: SparkSession, root: str) -> DataFrame:
    """Silver companies whose root occurs in no raw establishment row."""
    t = RawTables(spark, root)
    return quality.companies_without_establishment(t.silver_companies(), t.establishments())


def municipality_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Municipality names held by two or more codes, with the codes ascending."""
    return quality.municipality_name_collisions(RawTables(spark, root).silver_municipalities())


def foreign_establishments_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Establishments registered abroad (state ``EX``) per country, by raw rows since the
    silver rules reject them.
    """
    t = RawTables(spark, root)
    return quality.foreign_establishments_by_country(t.establishments(), t.silver_countries())


def status_reason_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Valid establishments that are not active, per status and reason, with the reason's
    description.
    """
    t = RawTables(spark, root)
    return quality.status_reason_distribution(t.valid_establishments(), t.silver_reasons())


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows, silver rows and rows dropped per table, from (name, raw, silver) triples."""
    t = RawTables(spark, root)
    return quality.layer_row_counts([
        ("establishments", t.establishments(), t.valid_establishments()),
        ("companies", t.companies(), t.company_roots()),
        ("municipalities", t.raw_spec(MUNICIPALITIES), t.silver_municipalities()),
        ("activity_codes", t.raw_spec(ACTIVITY_CODES), t.silver_activities()),
        ("status_reasons", t.raw_spec(STATUS_REASONS), t.silver_reasons()),
        ("countries", t.raw_spec(COUNTRIES), t.silver_countries()),
        ("qualifications", t.raw_spec(QUALIFICATIONS), t.silver_roles()),
    ])


# Versions across extracts

def latest_establishment_version(spark: SparkSession, root: str) -> DataFrame:
    """One row per key: the latest status date, then the smallest remaining raw columns in
    source order, NULLs last; typed as silver.
    """
    return versions.latest_version(RawTables(spark, root).validated_establishments())


def upsert_establishment_updates(spark: SparkSession, root: str) -> DataFrame:
    """Merge validated update rows into validated base rows."""
    t = RawTables(spark, root)
    return versions.merge_updates(t.validated_establishments(), t.validated_updates())


def status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose latest update version is newer than and differs in status from their latest
    base version.
    """
    t = RawTables(spark, root)
    return versions.status_changes(t.validated_establishments(), t.validated_updates())


def status_transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Keys per (old status, new status) among the status changes."""
    return versions.status_transition_matrix(status_changes(spark, root))


def new_establishments_in_update(spark: SparkSession, root: str) -> DataFrame:
    """Keys of valid update rows absent from every raw base row, per state and opening month."""
    t = RawTables(spark, root)
    return versions.new_establishments_in_update(t.establishments(), t.validated_updates())


def status_history(spark: SparkSession, root: str) -> DataFrame:
    """Status intervals per key: one row per distinct status date, valid until the key's next
    later status date; the last one is current.
    """
    t = RawTables(spark, root)
    return versions.status_history(t.validated_establishments(), t.validated_updates())


# Jobs that write tables

def refresh_gold(spark: SparkSession, root: str) -> DataFrame:
    """Publish the five marts from the silver views into a fresh folder and
    return (mart, rows, total) read back from the written files."""
    t = RawTables(spark, root)
    store = LayerStore(work_folder(spark, "refresh_gold"))
    gold.publish_marts(spark, t.valid_establishments(), t.silver_municipalities(), t.silver_activities(),
                       store.path(layers.GOLD, ""))
    return layers.read_gold_summary(spark, store)


def write_establishments_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Write silver establishments partitioned by ``uf`` into a fresh folder
    and return (uf, rows) read back from it."""
    est = RawTables(spark, root).valid_establishments()
    return layers.write_establishments_by_state(spark, est, work_folder(spark, "establishments_by_state"))


def closure_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the closure-risk model and score every active establishment."""
    est = RawTables(spark, root).valid_establishments()
    trained = model.train_closure_model(est)
    return model.score_active(trained.model, est)


def upsert_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Keys inserted and replaced, and update rows ignored, by the merge of
    the later extract into the base."""
    t = RawTables(spark, root)
    return versions.merge_outcome_counts(t.validated_establishments(), t.validated_updates())


def active_establishments_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    """Establishments in operation per stored state and municipality, with the municipality's
    name (NULL for codes missing from the lookup) and the active share of the municipality's
    valid establishments.
    """
    t = RawTables(spark, root)
    return states.active_establishments_by_municipality(t.valid_establishments(), t.silver_municipalities())
