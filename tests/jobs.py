"""Look up a job function of the library by its query name."""

from __future__ import annotations

from volpanel.plans import clusters, forecast, indicators, market

_MODULES = (market, indicators, clusters, forecast)
_ALIASES = {
    "index_series_long": market.index_series,
    "join_market_indices": indicators.join_indices,
    "sample_symbols": market.sampled_symbol_bars,
    "market_feature_table": indicators.market_feature_table,
}


def job(name: str):
    if name in _ALIASES:
        return _ALIASES[name]
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)



