"""Business rules as data.

Every rule that names a firm, a code or a threshold lives here, so that the
operators stay generic and a run is reproducible from (input tables, rules,
reporting date).  Names are compared after ``upper(trim(...))``; the values
below are therefore written in upper case.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Reporting clock used when a caller does not pass one.
DEFAULT_AS_OF = dt.datetime(2024, 7, 3, 12, 0, 0)
# Moment used by the point-in-time claim view when none is given.
DEFAULT_POINT_IN_TIME = dt.datetime(2023, 12, 31, 23, 59, 59)
# End stamp of an open type-2 version.
OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59)


@dataclass(frozen=True)
class HeadBuckets:
    """Head-of-damage descriptions that make up each reporting bucket."""

    repair: tuple[str, ...] = ("FIRST PARTY REPAIRS",)
    total_loss: tuple[str, ...] = ("FIRST PARTY TOTAL LOSS",)
    tow: tuple[str, ...] = ("FIRST PARTY VEHICLE RECOVERY",)
    hire: tuple[str, ...] = ("FIRST PARTY HIRE CAR",)
    salvage: tuple[str, ...] = ("FIRST PARTY SALVAGE",)
    windscreen: tuple[str, ...] = ("WINDSCREEN REPAIR", "WINDSCREEN REPLACE")

    def named(self) -> list[tuple[str, tuple[str, ...]]]:
        return [
            ("repair", self.repair),
            ("total_loss", self.total_loss),
            ("tow", self.tow),
            ("hire", self.hire),
            ("salvage", self.salvage),
            ("windscreen", self.windscreen),
        ]


@dataclass(frozen=True)
class Rules:
    # Line of business.
    member_prefix: str = "MC"
    insured_prefix: str = "IC"
    own_brand_prefix: str = "NORTHWIND OWN COVER"
    own_policy_prefixes: tuple[str, ...] = ("NWP", "NWQ")
    # claim_number -> workstream corrections applied by the finance view.
    finance_overrides: dict[str, str] = field(default_factory=dict)

    # Intake.
    import_method: str = "IMPORT"
    portal_method: str = "WEB PORTAL"
    intake_incomplete_tasks: tuple[str, ...] = (
        "INTAKE INCOMPLETE - CALL BACK",
        "INTAKE INCOMPLETE - DOCS",
    )
    intake_task_marker: str = "ENOL"
    intake_teams: tuple[str, ...] = ("INTAKE ALPHA", "INTAKE BRAVO", "INTAKE NIGHT")

    # Out-of-hours windows as (start, end) minute-of-day pairs, inclusive.
    insured_out_of_hours: tuple[tuple[int, int], ...] = ((21 * 60, 23 * 60 + 59), (60, 7 * 60 + 59))
    member_out_of_hours: tuple[tuple[int, int], ...] = ((22 * 60 + 45, 22 * 60 + 59), (60, 7 * 60 + 15))
    # Upper bound of the week-to-date day gap by weekday of the reporting date
    # (Spark dayofweek: 1 = Sunday ... 7 = Saturday).
    week_to_date_bound: tuple[int, ...] = (6, 7, 2, 3, 4, 5, 6)

    # Service providers.
    excluded_providers: tuple[str, ...] = ("CARRICK CAR RENTAL",)
    credit_repair_providers: tuple[str, ...] = (
        "KEYSTONE CREDIT REPAIRS",
        "LOWFIELD ACCIDENT REPAIR CREDIT",
    )
    # Tow providers: three standard ones (a, b, c) and the prepaid network (p).
    tow_a: str = "ROADLIFT RECOVERY GROUP"
    tow_b: str = "SWIFTLINE TOWING"
    tow_c: str = "MOORSIDE VEHICLE RECOVERY"
    tow_prepaid: str = "PREPAID TOW NETWORK"
    recovery_manager: str = "PENNANT LEGAL LLP"
    salvage_agent: str = "IRONBRIDGE SALVAGE"
    # Hire suppliers with their own claim-summary counters: (column label, name).
    hire_suppliers: tuple[tuple[str, str], ...] = (
        ("brightwheel", "BRIGHTWHEEL HIRE"),
        ("carrick", "CARRICK CAR RENTAL"),
        ("whitlock", "WHITLOCK HIRE 3"),
        ("coldharbour", "COLDHARBOUR HIRE 4"),
        ("meridian", "MERIDIAN CREDIT HIRE"),
        ("de_vries", "DE VRIES CREDIT HIRE 3"),
    )
    # Injury solicitor firms with their own counters: (column label, name,
    # matched as a name prefix).
    injury_firms: tuple[tuple[str, str, bool], ...] = (
        ("pennant", "PENNANT LEGAL LLP", False),
        ("ashdown_reeve", "ASHDOWN & REEVE", True),
        ("muller_hart", "MÜLLER-HART LAW 3", False),
        ("eastleigh", "EASTLEIGH LAW 4", False),
        ("lanyard", "LANYARD LAW 5", False),
        ("de_vries", "DE VRIES LAW 7", False),
    )

    # Ledgers.
    heads: HeadBuckets = field(default_factory=HeadBuckets)
    repair_hod: int = 11
    hire_hod: int = 9
    tow_hod: int = 10
    storage_hod: int = 13
    banked_status_key: int = 12
    fee_amounts: tuple[str, ...] = ("18", "24", "48", "72")
    # Ageing bands of the repair debt: (low, high, label), days inclusive.
    ageing_bands: tuple[tuple[int, int | None, str], ...] = (
        (1, 30, "0-30 Days"),
        (31, 60, "31-60 Days"),
        (61, 90, "61-90 Days"),
        (91, 120, "91-120 Days"),
        (121, 1095, "121-3 years"),
        (1096, None, "3 years +"),
    )
    outlay_categories: tuple[str, ...] = (
        "OUTLAY",
        "RECOVERY",
        "TOW OUTLAY",
        "MEMBER TOW OUTLAY",
        "TOW/REPAIR REFERRAL OUTLAY",
    )

    # Margins.
    default_reserve: str = "1300.81"
    flat_tow_margin: str = "239.40"
    seed_repair_rate: str = "0.25"
    seed_hire_rate: str = "0.20"
    rate_window_months: int = 3

    # Complaints and tasks.
    task_recent_months: int = 3

    # Vehicles: whole prestige makes, and (make, model substring) pairs.
    prestige_makes: tuple[str, ...] = ("BELCOURT", "HOLLIS")
    prestige_models: tuple[tuple[str, str], ...] = (
        ("DRESLER", "GT"),
        ("FALKE", "SPORT"),
        ("KETTERING MOTORS", "GT"),
    )

    # Affinity: raw affinity code -> panel insurer, and policy-number prefix ->
    # (affinity code, description) used when the claim carries no code.
    affinity_insurers: dict[str, str] = field(
        default_factory=lambda: {
            "AF01": "Lantern General",
            "AF02": "Quayline Underwriting",
            "AF03": "Kingsferry Motor",
            "AF04": "Orchid Assurance",
            "AF05": "Brookmere Cover",
            "AF06": "Fellgate Insurance",
            "AF07": "Saltmarsh General",
            "AF08": "Harbour Mutual Motor",
            "AF09": "Redvale Mutual",
            "AF10": "Tollbar Insurance",
        }
    )
    affinity_prefixes: tuple[tuple[str, str, str], ...] = (
        ("LGX", "AF01", "LANTERN GENERAL AFFINITY"),
        ("FGI", "AF06", "FELLGATE AFFINITY"),
        ("OAS", "AF04", "ORCHID AFFINITY"),
        ("HMM", "AF08", "HARBOUR MUTUAL AFFINITY"),
        ("NWP", "OWN1", "OWN COVER PERSONAL"),
        ("NWQ", "OWN2", "OWN COVER QUOTED"),
    )

    # Team for repairers on no team's list that are outside the approved network.
    unlisted_team: str = "REPAIR TEAM NON NETWORK"


DEFAULT_RULES = Rules()
