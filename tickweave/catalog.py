"""Registry of queries by name. Each query takes a SparkSession and an input directory and returns a DataFrame."""

from tickweave.jobs.drill import consume_restart_recovery
from tickweave.jobs.end_to_end import (
    end_to_end_all_outputs,
    end_to_end_price_indices,
    end_to_end_trading_activity,
)
from tickweave.jobs.monitoring import consumer_load_report
from tickweave.jobs.setup import create_warehouse_tables
from tickweave.metrics.beta import (
    benchmark_lead_lag,
    beta_calendar_windows,
    beta_metrics,
    beta_on_daily_closes,
    rolling_benchmark_correlation,
    up_down_market_beta,
)
from tickweave.metrics.incremental import incremental_metrics_refresh
from tickweave.metrics.indicators import (
    exponential_moving_averages,
    moving_average_crossovers,
    relative_strength_index,
)
from tickweave.metrics.price_index import price_indices
from tickweave.metrics.returns import simple_returns
from tickweave.metrics.risk import (
    approx_return_quantiles,
    max_drawdown,
    pair_risk_profile,
)
from tickweave.metrics.transform import transform_all_metrics
from tickweave.metrics.volatility import (
    rolling_mean_price,
    volatility_calendar_windows,
    volatility_metrics,
)
from tickweave.models.clusters import cluster_pairs_by_behaviour
from tickweave.models.factors import market_factors
from tickweave.models.forecast import forecast_volatility
from tickweave.models.garch import garch_volatility
from tickweave.models.networks import comovement_groups, correlation_spanning_forest
from tickweave.models.regimes import market_regime_days, market_regimes
from tickweave.models.robust import robust_beta
from tickweave.models.similarity import (
    approx_similar_pairs,
    comoving_pairs,
    hedge_candidates,
    top_pairs_correlation_matrix,
)
from tickweave.plans.requests import backfill_repair_plan, backfill_request_plan
from tickweave.prices.bars import daily_bars_from_responses
from tickweave.prices.candles import dedup_candles
from tickweave.prices.cross_rates import usd_prices_via_cross_rates
from tickweave.prices.resample import fill_hourly_closes, resample_closes
from tickweave.producer.backfill import backfill_candles_publish
from tickweave.producer.catalogue import load_landed_listings
from tickweave.producer.selection import rank_all_products, top_products_candidate_cap
from tickweave.producer.service import producer_service_run
from tickweave.producer.snapshot import daily_snapshot_publish
from tickweave.quality.candles import (
    approx_distinct_candles,
    candle_gap_report,
    candle_revision_report,
    price_spike_report,
    snapshot_price_vs_candle,
    warehouse_quality_report,
)
from tickweave.quality.fetches import fetch_failure_report
from tickweave.quality.messages import (
    approx_heavy_keys,
    quarantine_bad_messages,
    reconcile_topic_with_table,
    undeclared_fields_report,
)
from tickweave.quality.pairs import id_variant_report, pair_freshness_report
from tickweave.reports.backtest import backtest_momentum_portfolios
from tickweave.reports.dashboards import (
    chart_downsample,
    dashboard_trading_activity,
    dashboard_year_performance,
    pair_screener,
)
from tickweave.reports.listings import (
    notional_weighted_index,
    product_status_history,
    top_twenty_spells,
)
from tickweave.reports.market import market_breadth, ticker_spread_report
from tickweave.reports.performance import (
    monthly_excess_returns,
    most_volatile_pairs,
    trailing_returns,
)
from tickweave.streaming.bursts import stream_backfill_bursts
from tickweave.streaming.consumer import (
    consume_all_topics,
    consume_candle_topic,
    consume_market_topic,
)
from tickweave.streaming.dedup import stream_dedup_candles
from tickweave.streaming.live_activity import stream_trading_activity
from tickweave.streaming.live_candles import (
    stream_beta,
    stream_daily_bars,
    stream_price_move_alerts,
    stream_volatility,
)
from tickweave.streaming.live_pairs import stream_current_products, stream_price_index
from tickweave.streaming.replay import replay_rejected_candles
from tickweave.streaming.upserts import upsert_candles, upsert_market_snapshots

QUERIES = {
    query.__name__: query
    for query in (
        backfill_candles_publish,
        load_landed_listings,
        top_products_candidate_cap,
        rank_all_products,
        producer_service_run,
        daily_snapshot_publish,
        backfill_request_plan,
        backfill_repair_plan,
        stream_backfill_bursts,
        consume_market_topic,
        consume_candle_topic,
        consume_all_topics,
        stream_dedup_candles,
        consume_restart_recovery,
        stream_trading_activity,
        stream_daily_bars,
        stream_volatility,
        stream_price_move_alerts,
        stream_beta,
        stream_current_products,
        stream_price_index,
        upsert_candles,
        upsert_market_snapshots,
        daily_bars_from_responses,
        dedup_candles,
        usd_prices_via_cross_rates,
        resample_closes,
        fill_hourly_closes,
        beta_metrics,
        rolling_benchmark_correlation,
        beta_calendar_windows,
        beta_on_daily_closes,
        up_down_market_beta,
        benchmark_lead_lag,
        incremental_metrics_refresh,
        moving_average_crossovers,
        exponential_moving_averages,
        relative_strength_index,
        price_indices,
        simple_returns,
        pair_risk_profile,
        max_drawdown,
        approx_return_quantiles,
        transform_all_metrics,
        volatility_metrics,
        rolling_mean_price,
        volatility_calendar_windows,
        dashboard_year_performance,
        dashboard_trading_activity,
        chart_downsample,
        pair_screener,
        product_status_history,
        top_twenty_spells,
        notional_weighted_index,
        trailing_returns,
        monthly_excess_returns,
        most_volatile_pairs,
        market_breadth,
        ticker_spread_report,
        warehouse_quality_report,
        candle_gap_report,
        candle_revision_report,
        price_spike_report,
        snapshot_price_vs_candle,
        approx_distinct_candles,
        fetch_failure_report,
        quarantine_bad_messages,
        undeclared_fields_report,
        reconcile_topic_with_table,
        approx_heavy_keys,
        pair_freshness_report,
        id_variant_report,
        cluster_pairs_by_behaviour,
        market_factors,
        forecast_volatility,
        garch_volatility,
        correlation_spanning_forest,
        comovement_groups,
        market_regime_days,
        market_regimes,
        robust_beta,
        comoving_pairs,
        top_pairs_correlation_matrix,
        hedge_candidates,
        approx_similar_pairs,
        end_to_end_price_indices,
        end_to_end_trading_activity,
        end_to_end_all_outputs,
        create_warehouse_tables,
        consumer_load_report,
        replay_rejected_candles,
        backtest_momentum_portfolios,
    )
}
