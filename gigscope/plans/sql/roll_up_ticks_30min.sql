WITH {ticks}
SELECT slot, avg_price, total_volume FROM bars
