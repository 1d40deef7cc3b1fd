SELECT
    folder_id,
    strftime(fund_release_date, '%Y%m') AS month_income,
    count(*) AS payouts,
    coalesce(sum(premium_fee), 0) AS premium_fee,
    coalesce(sum(credit_card_fee), 0) AS credit_card_fee,
    coalesce(sum(campaign_fee), 0) AS campaign_fee,
    coalesce(sum(import_vat_income_tax), 0) AS import_vat_income_tax,
    sum(list_sum([premium_fee, credit_card_fee, campaign_fee, import_vat_income_tax]))
        AS unposted_total
FROM income_released
WHERE fund_release_date IS NOT NULL
    AND (premium_fee <> 0 OR credit_card_fee <> 0
        OR campaign_fee <> 0 OR import_vat_income_tax <> 0)
GROUP BY ALL
