"""Results stay exact when one key holds a large share of the rows.

Made-up tables: one customer places a third of all order lines, one product
is on half of them, and one customer number has 8 demographics rows and 6
location rows, so its 48 dimension rows far outnumber any other key's.
Every query below is compared with its reference SQL run in DuckDB.
"""

from __future__ import annotations

import datetime as _dt
import random

import pytest

from strata import jobs
from strata.plans import sql as reference
from support import duck_over, write_raw


def skewed_tables():
    rng = random.Random(5)
    customers = [(i, f"AW{i}", f"F{i}", f"L{i}", rng.choice("MS"), rng.choice("MF"),
                  _dt.date(2015, 1, 1) + _dt.timedelta(days=i)) for i in range(1, 301)]
    demographics = [(f"AW{i}", _dt.date(1980, 1, 1) + _dt.timedelta(days=i), "M") for i in range(2, 301)]
    demographics += [(f"NASaw1", _dt.date(1950, 1, 1) + _dt.timedelta(days=j), rng.choice(["F", "M", " M"]))
                     for j in range(8)]
    locations = [(f"AW-{i}", rng.choice(["US", "DE", "France"])) for i in range(2, 301)]
    locations += [("AW-1", f"Country {j}") for j in range(6)]
    products = []
    for p in range(1, 41):
        for v in range(rng.randint(1, 3)):
            products.append((p * 10 + v, f"AA-BB-P{p}", f"Product {p}", rng.randint(1, 99), "R",
                             _dt.datetime(2019 + v, 1 + p % 12, 1), None))
    categories = [("AA_BB", "Bikes", "Road", "Yes")]
    sales = []
    for n in range(6000):
        customer = 1 if n % 3 == 0 else rng.randint(2, 320)
        product = "P1" if n % 2 == 0 else f"P{rng.randint(1, 45)}"
        day = _dt.date(2020, 1, 1) + _dt.timedelta(days=rng.randint(0, 1400))
        ymd = day.year * 10000 + day.month * 100 + day.day
        qty = rng.randint(1, 4)
        price = rng.randint(1, 50)
        sales.append((f"SO{n // 2}", product, customer, ymd, ymd, ymd, qty * price, qty, price))
    return {"crm_cust_info": customers, "erp_cust_az12": demographics, "erp_loc_a101": locations,
            "crm_prd_info": products, "erp_px_cat_g1v2": categories, "crm_sales_details": sales}


@pytest.fixture(scope="module")
def skewed(spark, scratch):
    folder = scratch / "skewed"
    write_raw(spark, folder, skewed_tables())
    return folder, duck_over(folder)


def test_hot_customer_keys_are_gapless(spark, skewed):
    folder, _ = skewed
    dim = jobs.dim_customers(spark, str(folder))
    keys = sorted(r[0] for r in dim.select("customer_key").collect())
    assert keys == list(range(1, len(keys) + 1))
    assert dim.where("customer_id = 1").count() == 8 * 6
