"""Weather jobs against reference SQL, brute-force numpy/pandas and edge cases."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridcast.functions.savgol import hat_matrix
from gridcast.operators.weather import savgol_smooth
from gridcast.plans import weather_jobs as w


def _brute_savgol(y: np.ndarray, window=11, degree=2) -> np.ndarray:
    n, half = len(y), window // 2
    out = np.empty(n)
    x = np.arange(window)
    for i in range(n):
        s = min(max(i - half, 0), n - window)
        seg = y[s:s + window]
        if np.isnan(seg).any():
            out[i] = np.nan
            continue
        coef = np.polyfit(x, seg, degree)
        out[i] = np.polyval(coef, i - s)
    return out


def _series_df(spark, values, key="a"):
    pdf = pd.DataFrame({"k": key, "ts": pd.date_range("2024-01-01", periods=len(values), freq="h"),
                        "temp": pd.array([None if v is None else float(v) for v in values], dtype="Float64")})
    rows = [(r.k, r.ts.to_pydatetime(), None if pd.isna(r.temp) else float(r.temp)) for r in pdf.itertuples()]
    return spark.createDataFrame(rows, "k string, ts timestamp_ntz, temp double")


def test_kernel_rows():
    h = hat_matrix(11, 2) * 2145
    assert np.allclose(h[5], [-180, 45, 220, 345, 420, 445, 420, 345, 220, 45, -180])
    assert np.allclose(h[0], [1245, 810, 450, 165, -45, -180, -240, -225, -135, 30, 270])


def test_worked_example(spark):
    y = [2, 4, 3, 7, 6, 9, 12, 10, 15, 13, 18, 17, 21]
    want = np.array([4440, 6963, 9636, 12459, 15432, 18555, 22130, 25420, 28884, 32373,
                     35887, 39426, 42990]) / 2145
    got = savgol_smooth(_series_df(spark, y), ["k"], ["ts"], cols=("temp",))
    got = [r.temp for r in got.orderBy("ts").collect()]
    assert np.allclose(got, want, atol=1e-9)


def test_quadratic_unchanged_across_blocks(spark):
    n = 200
    i = np.arange(n, dtype=float)
    y = 0.5 * i * i - 3 * i + 7
    got = savgol_smooth(_series_df(spark, y), ["k"], ["ts"], cols=("temp",), block_rows=32)
    got = np.array([r.temp for r in got.orderBy("ts").collect()])
    assert np.allclose(got, y, rtol=1e-9, atol=1e-6)


def test_null_spoils_its_windows(spark):
    y = list(np.sin(np.arange(31) / 3.0))
    y[15] = None
    got = savgol_smooth(_series_df(spark, y), ["k"], ["ts"], cols=("temp",), block_rows=16)
    got = [r.temp for r in got.orderBy("ts").collect()]
    nulls = [i for i, v in enumerate(got) if v is None]
    assert nulls == list(range(10, 21))


def test_short_series_raises(spark):
    with pytest.raises(Exception):
        savgol_smooth(_series_df(spark, list(range(10))), ["k"], ["ts"], cols=("temp",)).collect()


def test_station_smoothing_matches_polyfit(spark, root):
    got = w.weather_smoothing(spark, root).filter(F.col("station_id") == 31405).toPandas()
    raw = (w.station_weather(__import__("gridcast.sources.tables", fromlist=["Tables"]).Tables(spark, root))
           .filter(F.col("station_id") == 31405).toPandas()
           .sort_values(["ts", "source_file"]).reset_index(drop=True))
    got = got.sort_values(["ts", "source_file"]).reset_index(drop=True)
    for c in ("temp", "humidity"):
        want = _brute_savgol(raw[c].to_numpy(dtype=float))
        have = got[c].to_numpy(dtype=float)
        assert np.array_equal(np.isnan(want), np.isnan(have))
        ok = ~np.isnan(want)
        assert np.allclose(have[ok], want[ok], rtol=1e-9, atol=1e-7)


def test_gap_fill_matches_pandas(spark, root):
    from gridcast.sources.tables import Tables
    got = w.weather_gap_fill(spark, root).toPandas()
    raw = w.station_weather(Tables(spark, root)).toPandas()
    raw["temp"] = raw["temp"].where(raw["temp"] != 999.9)
    for sid, grp in raw.groupby("station_id"):
        obs = grp.groupby("ts")["temp"].mean().dropna()
        full = obs.reindex(pd.date_range(obs.index.min(), obs.index.max(), freq="h"))
        want = full.interpolate(method="time")
        mine = got[got.station_id == sid].set_index("ts").sort_index()
        assert len(mine) == len(want)
        assert np.allclose(mine["temp"].to_numpy(), want.to_numpy(), atol=1e-9)
        assert (mine["filled"].to_numpy() == full.isna().to_numpy()).all()


def _write_station_file(path, frame, codes):
    # Station layout: unnamed timestamp column first, then measures by code.
    out = frame.rename(columns={v: k for k, v in codes.items()}).set_index("obs_ts")
    out.index.name = None
    out[[c for c in codes]].to_csv(path, date_format="%Y-%m-%d %H:%M:%S")


def test_station_files_round_trip(spark, small_root, tmp_path):
    from gridcast.sources.station_files import STATION_CODES, read_station_files

    obs = pd.read_parquet(f"{small_root}/weather_obs.parquet")
    files = sorted(obs.source_file.unique())[:4]
    for i, name in enumerate(files):
        part = obs[obs.source_file == name].drop(columns="source_file")
        codes = dict(STATION_CODES)
        if i == 1:  # measures in another order
            codes = dict(reversed(list(codes.items())))
        _write_station_file(tmp_path / name, part, codes)
    # Made-up odd file: a measure missing, blanks, a repeated hour, a bad line.
    (tmp_path / "ODDSTATION_2020.csv").write_text(
        ",HUM,TEMP\n2020-01-01 00:00:00,55,\n2020-01-01 00:00:00,55,\n"
        "2020-01-01 01:00:00,,12.5\nnot-a-time,1,2\n")
    (tmp_path / "notes.txt").write_text("ignored: not a .csv file\n")

    got = read_station_files(spark, str(tmp_path)).toPandas()
    want = obs[obs.source_file.isin(files)]
    odd = pd.DataFrame({
        "source_file": ["ODDSTATION_2020.csv"] * 3,
        "obs_ts": pd.to_datetime(["2020-01-01 00:00", "2020-01-01 00:00", "2020-01-01 01:00"]),
        "temp": [np.nan, np.nan, 12.5], "pressure": [np.nan] * 3, "wind_dir": [np.nan] * 3,
        "wind_speed": [np.nan] * 3, "humidity": [55.0, 55.0, np.nan]})
    want = pd.concat([want, odd], ignore_index=True)
    cols = list(want.columns)

    def canon(df):
        df = df[cols].copy()
        df["obs_ts"] = pd.to_datetime(df["obs_ts"]).astype("datetime64[us]")
        return df.sort_values(cols, na_position="first").reset_index(drop=True)

    assert len(got) == len(want)
    pd.testing.assert_frame_equal(canon(got), canon(want), check_dtype=False)
