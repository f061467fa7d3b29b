"""Plain-Python versions of the decoders, used as independent test oracles.

They read the landing table with pandas and parse bodies with the standard
``json`` module, which accepts bare NaN/Infinity and keeps the last of a
repeated key, as the collectors do.
"""

from __future__ import annotations

import json
import math
import re

import pandas as pd

DECIMAL_TEXT = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def load(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{tables_dir}/{name}.parquet")


def parse(body):
    if body is None:
        return None, False
    try:
        return json.loads(body), True
    except ValueError:
        return None, False


def counting(payloads: pd.DataFrame, feed: str, usable=None) -> dict:
    """(key, batch_id) -> body of the last landed status-200 reply (among ``usable`` parsed bodies)."""
    rows = payloads[(payloads.feed == feed) & (payloads.status == 200)]
    if usable is not None:
        rows = rows[[usable(*parse(b)) for b in rows.body]]
    keyed = feed in ("tvl", "volume")
    best = {}
    for r in rows.itertuples():
        k = (r.key if keyed else None, r.batch_id)
        rank = (r.landed_at, r.body is not None, r.body or "")
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r.body)
    return {k: v[1] for k, v in best.items()}


def number(value):
    """A finite JSON number or numeric text as float, else None."""
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        f = float(value)
        return f if math.isfinite(f) else None
    if isinstance(value, str) and DECIMAL_TEXT.match(value):
        f = float(value)
        return f if math.isfinite(f) else None
    return None


def text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, float) and not math.isfinite(value):
        return "NaN" if math.isnan(value) else ("Infinity" if value > 0 else "-Infinity")
    if isinstance(value, (int, float)):
        return repr(value)
    return json.dumps(value)


def kind(body):
    if body is None or body.strip() == "":
        return "empty"
    value, ok = parse(body)
    if not ok:
        return "bad"
    return "object" if isinstance(value, dict) else "array" if isinstance(value, list) else "scalar"


def flatten_site(payloads):
    out = []
    for (_, batch), body in counting(payloads, "site", lambda v, ok: ok and isinstance(v, dict)).items():
        value, ok = parse(body)
        for name, v in value.items():
            pairs = v.items() if isinstance(v, dict) else [("Value", v)]
            for metric, m in pairs:
                out.append((batch, name, metric, m))
    return out


def explode_staking(payloads):
    defaults = {"contractAddress": "", "symbol": "", "slug": "", "baseSlug": "", "fee": 10.0, "exchangeRatio": 1.0}
    out = []
    def usable(v, ok):
        return ok and isinstance(v, dict) and isinstance(v.get("supportedAssets"), list)

    for (_, batch), body in counting(payloads, "staking", usable).items():
        value, ok = parse(body)
        if not ok or not isinstance(value, dict) or not isinstance(value.get("supportedAssets"), list):
            continue
        for i, item in enumerate(value["supportedAssets"]):
            item = item if isinstance(item, dict) else {}
            row = [batch, i]
            for k in ["contractAddress", "symbol", "slug", "baseSlug"]:
                row.append(defaults[k] if k not in item else text(item[k]))
            for k in ["unstakingTime", "users"]:
                n = number(item[k]) if k in item else 0
                row.append(None if n is None else int(n))
            for k in ["apr", "fee", "price", "exchangeRatio", "supply"]:
                row.append(defaults.get(k, 0.0) if k not in item else number(item[k]))
            out.append(tuple(row))
    return out


def decode_farm_aprs(payloads):
    out = []
    for (_, batch), body in counting(payloads, "farm_apr", lambda v, ok: ok and isinstance(v, dict)).items():
        value, ok = parse(body)
        if not ok or not isinstance(value, dict):
            continue
        for k, v in value.items():
            if isinstance(v, dict):
                err = v.get("error")
                out.append((batch, k, None, None if err is None else text(err)))
            else:
                out.append((batch, k, number(v), None))
    return out


def keyed(payloads, feed, member, first):
    keys = payloads[payloads.feed == feed][["key", "batch_id"]].drop_duplicates()
    chosen = counting(payloads, feed)
    out = []
    for r in keys.itertuples():
        body = chosen.get((r.key, r.batch_id))
        value, ok = parse(body)
        amount = 0.0
        if ok and isinstance(value, list) and value:
            item = value[0] if first else value[-1]
            if isinstance(item, dict):
                n = number(item.get(member))
                amount = 0.0 if n is None else n
        out.append((r.batch_id, r.key, amount))
    return out


def decode_price_quotes(payloads):
    out = []
    for (_, batch), body in counting(payloads, "quotes").items():
        value, ok = parse(body)
        if not ok or not isinstance(value, list):
            continue
        last = {}
        for item in value:
            if isinstance(item, dict) and item.get("assetId") is not None:
                last[text(item["assetId"])] = item.get("price")
        for asset, price in last.items():
            out.append((batch, asset, text(price), number(price)))
    return out


def pools(payloads):
    out = {}
    for (_, batch), body in counting(payloads, "pools").items():
        value, ok = parse(body)
        data = value.get("data") if ok and isinstance(value, dict) else None
        lst = data.get("pools") if isinstance(data, dict) else None
        if not isinstance(lst, list):
            continue
        for item in lst:
            pid = text(item.get("id"))
            hours = item.get("poolHourData") if isinstance(item.get("poolHourData"), list) else []
            best = None
            for pos, h in enumerate(hours):
                start = number(h.get("periodStartUnix"))
                if start is not None and batch - 90000 <= start <= batch - 82800:
                    if best is None or (start, pos) > (best[0], best[1]):
                        best = (start, pos, number(h.get("volumeUSD")), number(h.get("feesUSD")))
            out[(batch, pid)] = (item, len(hours), best)
    return out


def quote_lists(payloads):
    """batch_id -> parsed quotes list (or None when the counting reply is not a list)."""
    out = {}
    for (_, batch), body in counting(payloads, "quotes").items():
        value, ok = parse(body)
        out[batch] = value if ok and isinstance(value, list) else None
    return out


def validate_required_keys(payloads):
    out = []
    for batch, items in quote_lists(payloads).items():
        if items is None:
            out.append((batch, False, 0))
            continue
        missing = sum(1 for it in items if not (isinstance(it, dict) and "assetId" in it and "price" in it))
        out.append((batch, missing == 0, missing))
    return out


def bad_price(price):
    if price is None:
        return False
    if isinstance(price, bool) or isinstance(price, (dict, list)):
        return True
    if isinstance(price, (int, float)):
        return price < 0
    n = number(price)
    return n is None or n < 0


def validate_non_negative(payloads):
    out = []
    for batch, items in quote_lists(payloads).items():
        if items is None:
            continue
        bad = sum(1 for it in items if isinstance(it, dict) and bad_price(it.get("price")))
        out.append((batch, bad == 0, bad))
    return out


def canonical(body):
    value, ok = parse(body)
    if body is None:
        return None
    return "J" + json.dumps(value, sort_keys=True) if ok else "T" + body


def staking_outcomes(payloads):
    site = counting(payloads, "site")
    staking = counting(payloads, "staking")
    batches = sorted(set(payloads[payloads.feed.isin(["site", "staking"])].batch_id))
    out, prev = {}, None
    for b in batches:
        s, ok_s = parse(site.get((None, b)))
        k, ok_k = parse(staking.get((None, b)))
        good = ok_s and isinstance(s, dict) and ok_k and isinstance(k, dict) and isinstance(k.get("supportedAssets"), list)
        if not good:
            out[b] = ("failed", 0, 0)
            continue
        content = (canonical(site.get((None, b))), canonical(staking.get((None, b))))
        out[b] = ("unchanged" if content == prev else "stored", len(s), len(k["supportedAssets"]))
        prev = content
    return out


def registry_symbols(registry: pd.DataFrame) -> dict:
    """asset id -> symbol of its last file line (None for 'N/A' or empty)."""
    out = {}
    for r in registry.sort_values("line_no").itertuples():
        out[r.asset_id] = None if r.symbol in (None, "N/A", "") else r.symbol
    return out


def round2(x):
    return float(f"{x:.2f}") if x is not None and math.isfinite(x) else x


def asset_yields(payloads, registry):
    reg = registry_symbols(registry)
    farm, tvl, vol = counting(payloads, "farm_apr"), counting(payloads, "tvl"), counting(payloads, "volume")

    def member(replies, key, batch, name, index):
        value, ok = parse(replies.get((key, batch)))
        if ok and isinstance(value, list) and value and isinstance(value[index], dict):
            n = number(value[index].get(name))
            return 0.0 if n is None else n
        return 0.0

    out = []
    for (_, b), body in farm.items():
        value, ok = parse(body)
        if not ok or not isinstance(value, dict):
            continue
        for k, x in value.items():
            f = None if isinstance(x, dict) else number(x)
            if f is None:
                continue
            t, w = member(tvl, k, b, "tvl_usd", 0), member(vol, k, b, "volume_usd", -1)
            pool = 0.0 if t <= 0 else w * 0.0025 * 365 / t * 100
            symbol = reg[int(k)] if k.isdigit() and int(k) in reg else "N/A"
            out.append((b, k, symbol, round2(f), round2(pool), round2(f + pool), round2(t), round2(w)))
    return out


def price_outcomes(payloads, registry, max_id=30, stored_rows=None):
    reg = {i: s for i, s in registry_symbols(registry).items() if i < max_id}
    lines = registry.groupby("asset_id").line_no.max().to_dict()
    quotes = counting(payloads, "quotes", lambda v, ok: ok and isinstance(v, list))
    out, prev = [], None
    for b in sorted(set(payloads[payloads.feed == "quotes"].batch_id)):
        value, ok = parse(quotes.get((None, b)))
        if not ok or not isinstance(value, list):
            out.append((b, "failed", 0, 0))
            continue
        last = {}
        for it in value:
            if isinstance(it, dict) and it.get("assetId") is not None:
                last[text(it["assetId"])] = it
        kept = []
        for i in sorted(reg, key=lambda i: lines[i]):
            it = last.get(str(i))
            if it is None or number(it.get("price")) == 0:
                continue
            bad = "price" not in it or bad_price(it.get("price"))
            kept.append(((str(i), reg[i], number(it.get("price"))), bad))
        n_bad = sum(1 for _, bad in kept if bad)
        if n_bad:
            out.append((b, "rejected", len(kept), n_bad))
        elif not kept:
            out.append((b, "empty", 0, 0))
        else:
            content = tuple(k for k, _ in kept)
            stored = content != prev
            out.append((b, "stored" if stored else "unchanged", len(kept), 0))
            if stored and stored_rows is not None:
                stored_rows.extend((b,) + k for k in content)
            prev = content
    return out


def reserves(positions, capped_pools=None, max_positions=None):
    """(batch_id, pool) -> (positions, amount0, amount1), valued at the smallest id's price."""
    rows = positions.drop_duplicates()
    liquidity = rows.liquidity.map(lambda t: number(t) if isinstance(t, str) else None)
    rows = rows.assign(L=liquidity)[liquidity.notna() & (liquidity > 0)]
    rows = rows.assign(pk=rows.pool_id.str.lower(), cur=rows.pool_sqrt_price.astype(float) / 2**96)
    out = {}
    for (b, pk), g in rows.groupby(["batch_id", "pk"]):
        if capped_pools is not None and pk not in capped_pools.get(b, ()):
            continue
        if max_positions is not None:
            g = g.sort_values("position_id").head(max_positions)
        ref = g.loc[g.position_id.astype("int64").idxmin()]
        a0 = a1 = 0.0
        for r in g.itertuples():
            lo, hi = sorted((math.sqrt(1.0001 ** r.tick_lower), math.sqrt(1.0001 ** r.tick_upper)))
            p = min(max(ref.cur, lo), hi)
            a0 += r.L * (hi - p) / (p * hi) if ref.cur < hi else 0.0
            a1 += r.L * (p - lo) if ref.cur > lo else 0.0
        out[(b, pk)] = (len(g), a0 / 10 ** int(ref.token0_decimals), a1 / 10 ** int(ref.token1_decimals))
    return out


def first_pools(payloads, limit=55):
    out = {}
    for (_, b), body in counting(payloads, "pools").items():
        value, ok = parse(body)
        data = value.get("data") if ok and isinstance(value, dict) else None
        items = data.get("pools") if isinstance(data, dict) else None
        if not isinstance(items, list):
            continue
        seen = []
        for it in items:
            pid = (text(it.get("id")) or "").lower() if isinstance(it, dict) else ""
            if pid and pid not in seen:
                seen.append(pid)
        out[b] = set(seen[:limit])
    return out
