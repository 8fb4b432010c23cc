"""Small staging tables covering every data quality issue that the source allows.

All customers, remarks and values are synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from math import inf, nan

from tests.support import month_range

# The last two IDs collide when cast to double.
CUSTOMER_IDS = [*range(100, 118), -5, 2**53, 2**53 + 1]
HOT_CUSTOMER = 100
DISTRICT_IDS = [10, 11, 12, 13, 14, 15]
COMMON_FAMILIES = ["GASEOSAS", "TEA", "LAGER"]
EDGE_CASE_FAMILIES = [
    "tea",
    "TEA ",
    "",
    None,
    "NÉCTAR",
    "NÉCTAR",
    "～",
    "\U0001f37a 'x'",
]
EDGE_CASE_PERIODS = [202113, 202100, 20211, 0, -202301, 210001, 202400, None]
LONG_REMARK = 'EN TRÁMITE, "urgente"\tver\r\nnota final \U0001f37a ' * 40


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for all five tables."""
    rng = random.Random(7)
    history = _history(rng)
    return {
        "venta_historica": history,
        "venta_entregas": _generate_deliveries(rng, history),
        "base_clientes": _generate_customers(rng),
        "info_distritos": _generate_districts(rng),
        "datos_macro": _generate_indicators(rng),
    }


def _maybe_replace(
    rng: random.Random, value: object, replacements: list, probability: float = 0.03
) -> object:
    return rng.choice(replacements) if rng.random() < probability else value


def _generate_sale(rng: random.Random, customer_id: int, period: int) -> tuple:
    # Multiples of 1/64 sum exactly in any order, so ties do not depend on the engine.
    volume = round(rng.lognormvariate(0, 1) * (1 + period % 100 / 6) * 64) / 64
    return (
        _maybe_replace(rng, rng.choice([1, 1, 3]), [2, None]),
        _maybe_replace(rng, customer_id, [None, 999], 0.02),
        _maybe_replace(rng, period, EDGE_CASE_PERIODS, 0.01),
        _maybe_replace(rng, rng.choice(COMMON_FAMILIES), EDGE_CASE_FAMILIES),
        _maybe_replace(rng, rng.randrange(4), [None]),
        _maybe_replace(
            rng, volume, [-volume, -volume, 0.0, -0.0, None, nan, 10.0, 4096.0], 0.1
        ),
    )


def _history(rng: random.Random) -> list[tuple]:
    sales = []
    for customer_id in CUSTOMER_IDS:
        active_periods = month_range(201901, 72)[
            rng.choice([0, 0, 20, 69]) : rng.choice([72, 72, 50])
        ]
        for period in (
            month_range(201901, 72) if customer_id == HOT_CUSTOMER else active_periods
        ):
            n_sales = 14 if customer_id == HOT_CUSTOMER else rng.randrange(5)
            sales += [_generate_sale(rng, customer_id, period) for _ in range(n_sales)]
    sales += [(1, 200, period, "LAGER", 1, 0.0) for period in month_range(202101, 40)]
    sales += [(1, 200, 202012, "LAGER", 1, 2.0), (3, 201, 202405, "ONLY ONE", 1, 1.5)]
    sales += [(1, 202, period, "STEADY", 1, 0.75) for period in month_range(202101, 48)]
    sales += [(1, None, None, "LAGER", 1, inf), (3, None, None, "TEA", 1, -inf)]
    sales += [(3, HOT_CUSTOMER, 202401, LONG_REMARK, 2, 1.0)] * 30 + rng.sample(
        sales, 60
    )
    rng.shuffle(sales)
    return [(5_000_000_000 + 3 * i, *sale) for i, sale in enumerate(sales)]


def _generate_deliveries(rng: random.Random, history: list[tuple]) -> list[tuple]:
    restated_ids = [row[0] for row in history if row[-1] in (inf, -inf, 4096.0)]
    row_ids = (
        restated_ids + [row[0] for row in rng.sample(history, 60)] + list(range(150))
    )
    row_ids += rng.choices(row_ids, k=80)
    rng.shuffle(row_ids)
    deliveries = []
    for delivery_id, row_id in enumerate(row_ids):
        issued_at = datetime(2025, 1, 1) + timedelta(hours=8 * delivery_id)
        period = _maybe_replace(
            rng, issued_at.year * 100 + issued_at.month, month_range(202308, 18), 0.3
        )
        deliveries.append(
            (
                delivery_id,
                issued_at,
                row_id,
                *_generate_sale(rng, rng.choice(CUSTOMER_IDS), period),
            )
        )
    # Move all of one customer's sales to another category, which must remove its features.
    reclassified_sales = [row for row in history if row[2] == 202]
    reclassified_at = datetime(2025, 3, 1)
    deliveries += [
        (9000 + i, reclassified_at, row[0], 2, *row[2:])
        for i, row in enumerate(reclassified_sales)
    ]
    deliveries += rng.choices(deliveries, k=40)
    rng.shuffle(deliveries)
    return deliveries


def _generate_customers(rng: random.Random) -> list[tuple]:
    customers = [
        (
            customer_id,
            _maybe_replace(rng, rng.choice(DISTRICT_IDS), [None, 99], 0.25),
            _maybe_replace(rng, rng.choice([1, 2]), [None], 0.1),
            rng.choice(["ALTO", "MEDIO", "medio", "", None]),
            rng.choice(["BAR", "BAR", "ALMACÉN", "\U0001f37a", "～", None]),
            rng.choice(["CON PATENTE", "SIN PATENTE", LONG_REMARK, None]),
        )
        for customer_id in [
            *CUSTOMER_IDS[:-4],
            *CUSTOMER_IDS[-2:],
            101,
            102,
            102,
            200,
            300,
            None,
        ]
    ]
    return customers + customers[3:5]


def _generate_districts(rng: random.Random) -> list[tuple]:
    districts = [
        (
            district_id,
            round(rng.random(), 3),
            rng.randrange(9000),
            7,
            rng.random() * 9,
            None,
        )
        for district_id in [*DISTRICT_IDS[:-2], 10, 20, 21, None]
    ]
    return [
        *districts,
        districts[1],
        (14, nan, 0, 7, inf, nan),
        (15, None, None, 7, 900.0, None),
    ]


def _generate_indicators(rng: random.Random) -> list[tuple]:
    def maybe_corrupt(value: float) -> float | None:
        return _maybe_replace(rng, round(value, 2), [None, nan, -inf], 0.06)

    periods = [*month_range(201807, 40), *month_range(202112, 38), 202206, 202113, None]
    return [
        (
            period,
            maybe_corrupt(20000 + 90 * i),
            *(maybe_corrupt(rng.gauss(mean, 2)) for mean in (500, 0, 100)),
        )
        + (maybe_corrupt(4.25), maybe_corrupt(6 + i / 30))
        for i, period in enumerate(periods)
    ]
