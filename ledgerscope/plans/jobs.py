"""Ingest, identity and load jobs over a folder of stored tables.

Each function takes ``(spark, folder)``, reads what it needs from
``<folder>/<table>.parquet`` and returns the job's result as a DataFrame.
Jobs that write tables write them into a fresh folder under the session's
shared checkpoint folder and return what they wrote.

The pseudonyms' salt comes from the session setting ``ledgerscope.salt`` or the
environment variable ``LEDGERSCOPE_SALT``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import identity as I
from ..operators import identity_faults
from ..operators.concentration import top_payees_flagged
from ..session import job_folder
from ..sources import downloads, listing, manifest, official, payments, workbooks, xlsx
from ..tables import read_table
from ..warehouse import Warehouse
from . import loads

# The instant (UTC) whose ledger is rebuilt unless another one is asked for.
AS_OF = dt.datetime(2026, 11, 1)


def salt_of(spark: SparkSession) -> str:
    """The secret salt of all pseudonyms: the session's ``ledgerscope.salt``, or
    else the environment variable ``LEDGERSCOPE_SALT``."""
    salt = spark.conf.get("ledgerscope.salt", None) or os.environ.get("LEDGERSCOPE_SALT")
    if not salt:
        raise ValueError("set ledgerscope.salt or LEDGERSCOPE_SALT to a secret salt")
    return salt


def _t(spark, folder, name) -> DataFrame:
    return read_table(spark, folder, name)


def _rows(spark, folder):
    return _t(spark, folder, "workbook_rows")


def _files(spark, folder):
    return _t(spark, folder, "source_files")


def _new_warehouse(spark, job) -> Warehouse:
    return Warehouse(spark, job_folder(spark, job))


# Sources and cleaning

def extract_download_links(spark, folder):
    return listing.extract_download_links(_t(spark, folder, "listing_pages"))


def flatten_catalog(spark, folder):
    return loads.report_catalog(_t(spark, folder, "catalog_responses"))


def select_data_files(spark, folder):
    return manifest.select_data_files(_files(spark, folder))


def detect_headers(spark, folder):
    return workbooks.detect_headers(_rows(spark, folder))


def unify_layouts(spark, folder):
    return workbooks.unify_layouts(_rows(spark, folder))


def clean_amounts(spark, folder):
    return payments.clean_amounts(workbooks.unify_layouts(_rows(spark, folder)))


def derive_periods(spark, folder):
    return payments.derive_periods(_rows(spark, folder), _files(spark, folder))


def derive_case_year(spark, folder):
    return payments.derive_case_year(workbooks.unify_layouts(_rows(spark, folder)))


def build_ledger(spark, folder):
    return payments.build_ledger(_rows(spark, folder), _files(spark, folder), salt_of(spark), loads.now_utc())


def build_payees(spark, folder):
    return payments.build_payees(_rows(spark, folder), _files(spark, folder), salt_of(spark))


def parse_period_labels(spark, folder):
    return official.parse_period_labels(_rows(spark, folder), _files(spark, folder))


def build_official_totals(spark, folder):
    return official.build_official_totals(_rows(spark, folder), _files(spark, folder))


def track_file_versions(spark, folder):
    """Checksums of all downloads and whether they changed."""
    return manifest.file_versions(_t(spark, folder, "fetched_files"))


def read_workbook_files(spark, folder):
    """The sheet rows of every downloaded workbook."""
    return xlsx.parse_workbooks(_t(spark, folder, "fetched_files"))


def rebuild_ledger_as_of(spark, folder, as_of: dt.datetime = AS_OF):
    """The ledger of every year as the downloaded files stood at ``as_of`` (UTC), stored anew."""
    return loads.rebuild_ledger(_t(spark, folder, "fetched_files"), _files(spark, folder),
                                _new_warehouse(spark, "rebuild_ledger_as_of"), as_of, salt_of(spark))


def report_restated_payments(spark, folder):
    """Published payments that a later download of their file added, withdrew or changed."""
    return downloads.restated_payments(_t(spark, folder, "fetched_files"), _files(spark, folder), salt_of(spark))


def report_rejected_input(spark, folder):
    """Files and rows that the payment load leaves out, counted by reason and kept for review."""
    return loads.quarantine_rejected_rows(_rows(spark, folder), _files(spark, folder),
                                          _new_warehouse(spark, "report_rejected_input"))


def find_split_payees(spark, folder):
    """People whose payments are split over several payee ids by misspelled names."""
    files = _files(spark, folder)
    accepted = downloads.accepted_downloads(downloads.payment_downloads(_t(spark, folder, "fetched_files"), files), files)
    return identity_faults.split_payees(identity_faults.identities(accepted, salt_of(spark)))


def find_merged_namesakes(spark, folder):
    """Payee ids that probably cover several people of one name."""
    return identity_faults.merged_namesakes(_t(spark, folder, "payees"), _t(spark, folder, "payments"))


def latest_snapshot(spark, folder):
    return official.latest_snapshot(_t(spark, folder, "official_snapshots"))


def official_overlaps(spark, folder):
    """Kept official periods that overlap an earlier-starting kept period."""
    return official.official_overlaps(official.latest_snapshot(_t(spark, folder, "official_snapshots")))


def refresh_years(spark, folder, current_year: int = 2026, force: bool = False):
    """Payment files an incremental load must reload for ``current_year``, with the reason."""
    return manifest.refresh_years(_files(spark, folder), _t(spark, folder, "payments"), current_year, force)


def source_lineage(spark, folder):
    """Lineage of the selected payment files (rows the ledger build keeps from each) and of the
    totals files."""
    ledger = payments.build_ledger(_rows(spark, folder), _files(spark, folder), salt_of(spark),
                                   loads.now_utc())
    return loads.source_lineage(_files(spark, folder), ledger, loads.now_utc())


def check_constraints(spark, folder):
    """Not-null and key violations of the stored tables, one row per rule."""
    names = ["payments", "payees", "cohort", "source_files", "official_snapshots"]
    return loads.check_constraints({n: _t(spark, folder, n) for n in names})


# Identity

def normalize_names(spark, folder):
    return I.normalize_names(_t(spark, folder, "payees"))


def pseudonymize(spark, folder):
    return I.pseudonymize(_t(spark, folder, "payees"), salt_of(spark))


def identity_audit(spark, folder):
    return I.identity_audit(_t(spark, folder, "payees"))


def match_roster(spark, folder):
    return I.match_roster(_t(spark, folder, "roster"), _t(spark, folder, "payees"))


def match_summary(spark, folder):
    return I.match_summary(match_roster(spark, folder))


def resolve_cohort(spark, folder):
    return I.resolve_cohort(match_roster(spark, folder))


def attach_names(spark, folder):
    return I.attach_names(_t(spark, folder, "cohort"), _t(spark, folder, "payees"))


def mask_roles(spark, folder):
    return I.mask_roles(_t(spark, folder, "cohort"))


# Loads and publishing

def load_payment_workbooks(spark, folder):
    """Whole payment load of the fetched workbooks: ledger, private payees and lineage, checked
    and written; returns the written ledger."""
    return loads.load_payment_workbooks(spark, _rows(spark, folder), _files(spark, folder),
                                        _new_warehouse(spark, "load_payment_workbooks"), salt_of(spark))


def load_official_totals(spark, folder):
    """Official totals of the fetched totals files merged with the stored snapshots, latest row
    per period, written with its lineage; returns the written table."""
    return loads.load_official_totals(spark, _rows(spark, folder), _files(spark, folder),
                                      _t(spark, folder, "official_snapshots"),
                                      _new_warehouse(spark, "load_official_totals"))


def link_committee_roster(spark, folder):
    """The committee cohort linked from the roster and written; returns the written cohort."""
    return loads.link_committee(spark, _t(spark, folder, "roster"), _t(spark, folder, "payees"),
                                _t(spark, folder, "cohort"), _new_warehouse(spark, "link_committee_roster"))


def publish_editions(spark, folder):
    """Public and private editions of the stored tables; returns the public payees table."""
    lineage = loads.source_lineage(_files(spark, folder), _t(spark, folder, "payments"), loads.now_utc())
    return loads.publish_editions(
        spark, _t(spark, folder, "payments"), _t(spark, folder, "payees"), _t(spark, folder, "cohort"),
        official.latest_snapshot(_t(spark, folder, "official_snapshots")), lineage,
        _new_warehouse(spark, "public_edition"), _new_warehouse(spark, "private_edition"))


def build_income_statements(spark, folder):
    """Every payee's yearly income statement, stored with the payments that don't add up."""
    return loads.store_income_statements(_t(spark, folder, "payments"), _new_warehouse(spark, "build_income_statements"))


def build_findings_register(spark, folder):
    """All findings of the six detectors, stored, and the payees that they flag."""
    return loads.store_findings(_t(spark, folder, "payments"), _new_warehouse(spark, "build_findings_register"))


def export_ranking_csv(spark, folder):
    """The flagged top-payee ranking, also written as one UTF-8 CSV file with a header."""
    ranking = top_payees_flagged(_t(spark, folder, "payments"), _t(spark, folder, "cohort"))
    return loads.export_ranking_csv(ranking, f"{job_folder(spark, 'export_ranking_csv')}/ranking")
