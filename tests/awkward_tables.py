"""Generators for small synthetic input tables with many edge cases."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from saverscope.plans.lookups.routes import ROUTES

_START_DATE = date(2022, 11, 20)
_FIRST_FETCH = datetime(2025, 3, 8)

# Two markets share a currency, one is pegged, and several are missing one or all series.
_MARKETS = [
    ("NG", "NGN", "west"),
    ("AA", "AAC", "west"),
    ("AB", "AAC", "west"),
    ("PEG", "PEGC", "west"),
    ("ÉÉ", "ÉÉC", "west"),
    ("NOIX", "NOIXC", "west"),
    ("NOFX", "NOFXC", "east"),
    ("LATE", "LATEC", "east"),
    ("OLD", "OLDC", None),
    ("VOID", "VOIDC", None),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "markets": [
            {"country": c, "currency": m, "peer_group": g} for c, m, g in _MARKETS
        ],
        "exchange_rates": _generate_exchange_rates(rng),
        "gold_prices": [
            {
                "price_date": day,
                "close_usd": value,
                "source": rng.choice(["stooq", "other"]),
            }
            for day, value in _generate_random_walk(rng, 20, 800, 1800, 2, 0.5)
            if day.year != 2024 or day.month in (3, 4)
        ],
        "index_levels": _generate_index_levels(rng),
        "inflation": [
            {"country": country, "year": year, "inflation": _generate_percentage(rng)}
            for country, year in _generate_country_years(rng)
        ],
        "interest_rates": [
            {
                "country": country,
                "year": year,
                "rate_type": rate_type,
                "rate_pct": _generate_percentage(rng),
            }
            for rate_type in ("deposit", "Deposit", "lending")
            for country, year in _generate_country_years(rng)
        ],
        "feed_responses": _add_duplicate_rows(
            rng, [_generate_response(rng, n) for n in range(900)]
        ),
        "fx_quotes": _add_duplicate_rows(
            rng, [_generate_quote(rng, n) for n in range(1500)]
        ),
        "lookup_requests": [_generate_request(rng) for _ in range(900)],
    }


def _generate_random_walk(
    rng, start_offset, end_offset, level, decimals, density, step=0.02
):
    """Yield (date, value) pairs with gaps, zeros, negative values and misplaced decimal points."""
    for offset in range(start_offset, end_offset):
        level *= 1 + rng.gauss(0, step)
        if rng.random() < density:
            error_factor = (
                rng.choices([1, 0, -1, 10, 0.1], [96, 1, 1, 1, 1])[0] if step else 1
            )
            yield _START_DATE + timedelta(
                days=offset
            ), f"{level * error_factor:.{decimals}f}"


def _generate_exchange_rates(rng):
    series = {
        ("USD", "NGN"): _generate_random_walk(rng, 0, 830, 450, 6, 0.7),
        ("GBP", "NGN"): _generate_random_walk(rng, 0, 838, 560, 2, 0.7),
        ("usd", "NGN"): _generate_random_walk(rng, 800, 805, 450, 2, 1),
        ("USD", "AAC"): _generate_random_walk(rng, 40, 820, 1.005, 3, 0.8),
        ("GBP", "AAC"): _generate_random_walk(rng, 40, 820, 1.25, 3, 0.5),
        ("USD", "PEGC"): _generate_random_walk(rng, 0, 830, 3.675, 3, 0.6, step=0),
        ("GBP", "PEGC"): _generate_random_walk(rng, 0, 830, 4.6, 3, 0.6),
        ("USD", "ÉÉC"): _generate_random_walk(rng, 0, 830, 0.000400, 6, 0.07),
        ("USD", "NOIXC"): _generate_random_walk(rng, 0, 830, 4_000_000_000, 6, 0.4),
        ("GBP", "NOIXC"): _generate_random_walk(rng, 0, 830, 5_000_000_000, 6, 0.4),
        ("EUR", "NOFXC"): _generate_random_walk(rng, 0, 100, 7, 2, 0.5),
        ("USD", "LATEC"): _generate_random_walk(rng, 825, 826, 7, 2, 1, step=0),
        ("USD", "OLDC"): _generate_random_walk(rng, 0, 10, 7, 2, 1),
        ("CHF", "STRAY"): _generate_random_walk(rng, 0, 3, 0, 2, 1, step=0),
    }
    return [
        {
            "base_currency": base,
            "target_currency": target,
            "rate_date": day,
            "rate": value,
            "source": rng.choice([None, "frankfurter", "manual"]),
            "loaded_at": rng.choice([None, "2025-01-01", "2030-01-01"]),
        }
        for (base, target), points in series.items()
        for day, value in points
    ]


def _generate_index_levels(rng):
    series = {
        "NG": _generate_random_walk(rng, 5, 834, 50_000, 2, 0.7),
        "AA": _generate_random_walk(rng, 100, 500, 40, 0, 0.6),
        "AB": [
            point
            for point in _generate_random_walk(rng, 0, 830, 900, 2, 0.2)
            if point[0].year != 2023
        ],
        "PEG": _generate_random_walk(rng, 0, 830, 100, 2, 0.3, step=0),
        "ÉÉ": _generate_random_walk(rng, 0, 700, 8, 2, 0.3),
        "NOFX": _generate_random_walk(rng, 0, 60, 100, 2, 0.5),
        "LATE": _generate_random_walk(rng, 824, 828, 100, 2, 1),
        "OLD": _generate_random_walk(rng, 0, 10, 100, 2, 1),
        "UNLISTED": _generate_random_walk(rng, 0, 60, 100, 2, 0.5),
    }
    return [
        {"country": country, "index_date": day, "asi_value": value}
        for country, points in series.items()
        for day, value in points
    ]


def _generate_country_years(rng):
    countries = [market[0] for market in _MARKETS[:-1]] + ["UNLISTED", "ng"]
    return [
        (c, year) for c in countries for year in range(2016, 2026) if rng.random() < 0.9
    ]


def _generate_percentage(rng):
    edge_case = rng.choice([None, "0", "5", "5", "1.005", "-2.505", "-100", "-999"])
    return edge_case if rng.random() < 0.25 else f"{rng.uniform(-3, 40):.14f}"


def _generate_timestamp(rng):
    """Return a random timestamp from a small set of values so that ties are common."""
    return _FIRST_FETCH + timedelta(minutes=30 * rng.randrange(140))


def _add_duplicate_rows(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _choose_weighted(rng, default, *alternatives):
    return default if rng.random() < 0.85 else rng.choice(alternatives)


def _generate_quote(rng, quote_id):
    fetched_at = _generate_timestamp(rng)
    fetch_date = fetched_at.date()
    rate = rng.choice(["1500", "1500.005", f"{rng.uniform(1400, 1600):.6f}"])
    return {
        "quote_id": quote_id,
        "base_currency": _choose_weighted(rng, "USD", "GBP", "usd", " USD", "", "EURO"),
        "target_currency": _choose_weighted(
            rng, rng.choice(["NGN", "NGN", "AAC"]), "NEW", "ELEVENCHARS"
        ),
        "rate": _choose_weighted(rng, rate, None, "0", "-1"),
        "rate_date": _choose_weighted(
            rng,
            fetch_date,
            None,
            fetch_date + timedelta(days=1),
            fetch_date - timedelta(days=rng.randrange(2000)),
        ),
        "source": _choose_weighted(
            rng, "frankfurter", None, "manual", "s" * 50, "s" * 51
        ),
        "fetched_at": fetched_at,
    }


def _generate_response(rng, response_id):
    def random_date():
        return str(_FIRST_FETCH.date() - timedelta(days=rng.randrange(60)))

    def random_value():
        valid_value = round(rng.uniform(1, 3000), rng.choice([2, 7]))
        return _choose_weighted(
            rng, valid_value, None, 0, -1.5, "12.345", "n/a", 4.2e15, True, [1]
        )

    def make_daily_records(value_key):
        return [
            {
                "date": _choose_weighted(
                    rng, random_date(), random_date(), None, "2025-02-30", "2025-1-5"
                ),
                value_key: random_value(),
            }
            for _ in range(rng.randrange(4))
        ]

    def make_indicator_record():
        year = _choose_weighted(
            rng, str(rng.randrange(2021, 2027)), 2024, "2023Q2", None
        )
        country = _choose_weighted(
            rng, rng.choice(["NG", "AA"]), None, "NEW", "ELEVENCHARS"
        )
        return {"country": {"id": country}, "date": year, "value": random_value()}

    def make_csv_body():
        rows = [
            (p["date"] or "", "" if p["v"] is None else p["v"])
            for p in make_daily_records("v")
        ]
        header = _choose_weighted(
            rng, "Close,Note,Date", '\ufeff"Close","Note","Date"', "close,Note,Date"
        )
        lines = [
            header,
            "",
            *(f'{close},"a, b",{price_date}' for price_date, close in rows),
        ]
        return rng.choice(["\n", "\r\n"]).join(lines)

    def make_index_body():
        history = _choose_weighted(rng, make_daily_records("value"), None, "closed", {})
        return json.dumps(
            {
                "success": _choose_weighted(rng, True, False, None, "true"),
                "history": history,
            }
        )

    def make_gold_body():
        keys = rng.sample(["price_close", "close", "price", "error", "metal"], k=3)
        return json.dumps(
            {key: rng.choice([random_value(), random_value(), 0, None]) for key in keys}
        )

    def make_indicator_body():
        records = [make_indicator_record() for _ in range(rng.randrange(4))]
        return json.dumps(
            _choose_weighted(rng, [{"page": 1}, records], [{}], [{}, None], [{}, {}])
        )

    body_factories = {
        "fx_daily": lambda: json.dumps(make_daily_records("rate")),
        "fx_range": lambda: json.dumps(make_daily_records("rate"), indent=1),
        "gold_daily": make_gold_body,
        "gold_csv": make_csv_body,
        "index_daily": make_index_body,
        "index_range": make_index_body,
        "inflation": make_indicator_body,
        "deposit": make_indicator_body,
        "FX_DAILY": lambda: "[]",
    }
    feed = rng.choice(list(body_factories))
    body = body_factories[feed]()
    return {
        "response_id": response_id,
        "feed": feed,
        "base": _choose_weighted(rng, "USD", None, "GBP", "EURO"),
        "quote": _choose_weighted(rng, "NGN", None, "AAC", "ELEVENCHARS"),
        "country": _choose_weighted(rng, "NG", None, "AA", "ELEVENCHARS"),
        "request_date": _choose_weighted(
            rng, rng.choice([random_date(), "2025-03-09"]), None, random_date()
        ),
        "status": _choose_weighted(rng, 200, None, 500, 204),
        "fetched_at": _generate_timestamp(rng),
        "body": _choose_weighted(
            rng, body, None, "", body[:-2], body + " x", "<html>", "{}", "[]", "null"
        ),
    }


def _generate_request(rng):
    def random_date():
        return _choose_weighted(
            rng, _START_DATE + timedelta(days=rng.randrange(-30, 900)), None
        )

    def random_year():
        return _choose_weighted(rng, rng.randrange(2018, 2027), None, None, 0)

    country = rng.choice(["NG", rng.choice(_MARKETS)[0]])
    return {
        "route": _choose_weighted(
            rng, rng.choice(list(ROUTES)), "indicators", "FX_LATEST", "fx_volatility"
        ),
        "country": _choose_weighted(rng, country, None, "ng", " NG", "éé", "UNLISTED"),
        "base": _choose_weighted(
            rng, rng.choice(["USD", "gbp", None]), "CHF", " USD", ""
        ),
        "start_date": random_date(),
        "end_date": random_date(),
        "start_year": random_year(),
        "end_year": random_year(),
        "row_limit": _choose_weighted(rng, rng.choice([None, 1, 7, 5000]), 0, 5001, -1),
        "requested_at": _generate_timestamp(rng) - timedelta(hours=1),
    }
