-- Tract indicators and the transit-dependent flag.
SELECT *, zero_vehicle_pct > median(zero_vehicle_pct) OVER ()
          AND median_income < 80000 AND housing_cost_burden_pct > 30 AS transit_dependent
FROM (
    SELECT tract_id, if(median_income >= 0, median_income::DOUBLE, NULL) AS median_income,
           if(households > 0, 100 * zero_vehicle_households / households, NULL) AS zero_vehicle_pct,
           if(renter_households > 0, 100 * burdened_households / renter_households, NULL) AS housing_cost_burden_pct,
           if(workers > 0, 100 * outbound_workers / workers, NULL) AS interborough_commute_pct
    FROM acs_tracts
)
