SELECT * REPLACE (
    if(isnan(tavg), NULL, tavg) AS tavg,
    if(isnan(tmin), NULL, tmin) AS tmin,
    if(isnan(tmax), NULL, tmax) AS tmax,
    if(isnan(prcp), NULL, prcp) AS prcp,
    if(isnan(wspd), NULL, wspd) AS wspd,
    if(isnan(pres), NULL, pres) AS pres)
FROM weather_obs
