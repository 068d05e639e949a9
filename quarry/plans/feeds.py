"""Descriptions of the four curated telecom feeds.

A feed is described by data (raw table, rule dataset, typed columns, key), so
one curation job serves all of them, in batch and in streaming.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.timestamps import FEED_FORMATS, cast_timestamp, parse_timestamp

ACTOR = "data_engineer_group"


def _iso(c: Column) -> Column:
    return parse_timestamp(c, FEED_FORMATS[:1])


def _any_feed_format(c: Column) -> Column:
    return parse_timestamp(c, FEED_FORMATS)


@dataclass(frozen=True)
class FeedSpec:
    dataset: str                 # name of the rule set
    raw_table: str               # landed table
    sk: str                      # surrogate key column
    columns: tuple[str, ...]     # business columns, in output order
    conversions: dict[str, Callable[[Column], Column]] = field(default_factory=dict)
    business_key: tuple[str, ...] = ()
    job_name: str = ""

    @property
    def curated(self) -> str:
        return f"{self.dataset}_silver"

    @property
    def rejects(self) -> str:
        return f"{self.dataset}_silver_dq"

    def typed(self) -> list[Column]:
        """Business columns with conversions applied, in output order."""
        return [self.conversions[c](F.col(c)).alias(c) if c in self.conversions else F.col(c)
                for c in self.columns]

    def output_columns(self) -> list[str]:
        return [self.sk, *self.columns, "dq_status", "crtd_dttm", "crtd_by"]


ALARM = FeedSpec(
    dataset="alarm", raw_table="alarm_raw", sk="alarm_sk",
    columns=("id_alarm", "date_time_notif", "date_time", "name_sub_supplier", "gravity", "tipo_notif",
             "cod_local", "technology_name", "ins_sub_sup", "object", "desc_alm", "id_notif", "mac_id"),
    conversions={"date_time_notif": cast_timestamp, "date_time": _iso},
    business_key=("id_alarm",), job_name="alarm_curation_job")

OUTAGE = FeedSpec(
    dataset="breakdown", raw_table="outage_raw", sk="outage_sk",
    columns=("id_breakdown", "cod_ac", "cod_pt", "total_lr", "total_breakdown", "date_creation",
             "date_confirmation", "date_fetch", "cod_gr_elem", "parque", "date_forecast",
             "date_forecast_end", "observation", "reference", "reference_indisp"),
    conversions={c: _any_feed_format for c in ("date_creation", "date_confirmation", "date_fetch",
                                               "date_forecast", "date_forecast_end")},
    business_key=("id_breakdown",), job_name="breakdown_curation_job")

MODEM = FeedSpec(
    dataset="cablemodem", raw_table="modem_raw", sk="modem_sk",
    columns=("ccer_dn", "cer_dn", "downstream_name", "hub", "mac_addr", "metrics_date",
             "rx_power_dn", "snr_dn"),
    conversions={"metrics_date": _iso},
    business_key=("hub", "mac_addr", "downstream_name", "metrics_date"), job_name="cablemodem_curation_job")

DEVICE = FeedSpec(
    dataset="inhome", raw_table="device_raw", sk="device_sk",
    columns=("deviceid", "latencyaverage", "lineid", "mac", "rssi", "rssihistogramavgtput",
             "rssihistogramcount", "stationtype", "throughputactiveaverage", "ticket_7d"),
    business_key=("mac", "deviceid"), job_name="inhome_curation_job")

FEEDS = {s.dataset: s for s in (ALARM, OUTAGE, MODEM, DEVICE)}
