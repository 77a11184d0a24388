WITH {ticks}
SELECT line, reason FROM checked WHERE reason IS NOT NULL
