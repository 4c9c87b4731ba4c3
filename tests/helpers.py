"""Shared test helpers: stage stored tables as landed CSV files."""

import os
import uuid

from landfall.sources.csv import write_csv
from landfall.sources.tables import read_table

TABLES = ("category_names", "merchants", "products", "buyers", "shop_orders", "order_lines",
          "order_payments", "order_reviews", "geo_points")


def stage_csv(spark, df, folder, file_name):
    """Write ``df`` as the single CSV file ``folder/file_name``."""
    tmp = os.path.join(folder, f"_tmp_{uuid.uuid4().hex[:8]}")
    write_csv(df, tmp, single_file=True)
    part = [f for f in os.listdir(tmp) if f.startswith("part-")][0]
    os.makedirs(folder, exist_ok=True)
    os.replace(os.path.join(tmp, part), os.path.join(folder, file_name))
    return os.path.join(folder, file_name)


def stage_tables(spark, tables_dir, folder, names=TABLES, transform=None):
    os.makedirs(folder, exist_ok=True)
    for name in names:
        df = read_table(spark, tables_dir, name)
        if transform is not None:
            df = transform(name, df)
        stage_csv(spark, df, folder, f"{name}.csv")
    return folder
