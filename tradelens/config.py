"""Business constants of the trading desk, gathered in one frozen settings object.

Every job takes its clock (``as_of``) and its rule constants from here so that a run is
reproducible and a desk with other codes can override them without touching the plans.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    # The clock of every "to date" question; replaces the wall clock.
    as_of: dt.date = dt.date(2026, 12, 31)
    # First delivery date costed by the gain jobs.
    gain_from: dt.date = dt.date(2025, 1, 1)
    # Action codes: sales orders, purchases and swaps.
    sales_actions: tuple[int, ...] = (1, 11, 12, 14)
    cif_actions: tuple[int, ...] = (11,)
    fot_actions: tuple[int, ...] = (1, 12)
    purchase_actions: tuple[int, ...] = (2, 10)
    swap_actions: tuple[int, ...] = (6, 7)
    # Actions whose uninvoiced deliveries carry no credit exposure.
    no_exposure_actions: tuple[int, ...] = (2, 6, 7, 9, 10)
    # Purchase ids are the order ids whose decimal text starts with this prefix.
    purchase_id_prefix: str = "2000"
    # Storage-fee item, VAT factor and warehouse handling cost per ton (USD).
    storage_fee_item: int = 1005
    vat_factor: float = 1.18
    handling_per_ton: float = 16.0
    # The desk's own warehouses, and the own company's party id.
    own_warehouses: tuple[int, ...] = (1144, 1411, 1367, 1366, 1289, 1101, 943)
    own_company: int = 1
    # Shortage and storage accounts (receivers of adjustment deliveries).
    shortage_account: int = 950
    storage_account: int = 951
    # Excluded expense service code, and service codes capitalised into goods.
    excluded_service: int = 14
    goods_services: tuple[int, ...] = (0, 4, 5, 19, 30)
    # P&L codes of the landed-cost classes.
    pnl_goods: int = 1010
    pnl_demurrage: int = 1201
    pnl_discharge: int = 2270
    pnl_shortage: int = 1111
    # Position limits per product group (tons, symmetric), and the default.
    group_limits: tuple[tuple[str, float], ...] = (
        ("GRAINS", 65000.0),
        ("PROTEIN", 30000.0),
        ("PULSES", 5000.0),
    )
    default_limit: float = 10000.0
    # Defaults of the item dimension.
    default_group: str = "FEED STUFF"
    default_article: str = "Other"
    # The e-mail that sees every agent's rows.
    manager_email: str = "manager@desk.example"
    # First day of the calendar.
    calendar_start: dt.date = dt.date(2018, 1, 1)
    extra: dict = field(default_factory=dict, compare=False)


DEFAULT = Settings()
