import datetime
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, datetime.datetime):
        return v.date()
    return v


def frame_rows(pdf: pd.DataFrame, columns):
    """Rows of a pandas frame as sorted tuples, NULL-safe, floats to 9 decimals."""
    sub = pdf[list(columns)].astype(object).where(pdf[list(columns)].notna(), None)
    return sorted((tuple(_norm(v) for v in row) for row in sub.itertuples(index=False)), key=repr)


def df_rows(df, columns=None):
    columns = columns or df.columns
    return frame_rows(df.toPandas(), columns)
