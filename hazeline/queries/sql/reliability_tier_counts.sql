SELECT reliability_tier, count(*) AS stations FROM {{build_station_dim}} GROUP BY reliability_tier
