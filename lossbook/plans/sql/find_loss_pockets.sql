WITH described AS (
    SELECT line_of_business, product, broker, underwriting_year, region, insureds.country, industry, segment,
        (coalesce(earned, 0) * 100)::HUGEINT AS premium, (incurred * 100)::HUGEINT AS loss
    FROM regional_portfolio LEFT JOIN insureds USING (customer_id)
),
choices AS (
    SELECT *, [line_of_business, product, broker, underwriting_year::VARCHAR, region, country, industry, segment] AS own,
        [own[i] FOR i IN range(1, 9) IF (mask >> (i - 1)) & 1 = 1] AS chosen
    FROM described, range(1, 256) masks (mask)
),
pockets AS (
    SELECT DISTINCT
        CASE WHEN count(COLUMNS('^(line|product|broker|underwriting|region|country|industry|segment)')) = count(*)
            AND count(DISTINCT COLUMNS('^(line|product|broker|underwriting|region|country|industry|segment)')) = 1
            THEN min(COLUMNS('^(line|product|broker|underwriting|region|country|industry|segment)')) END,
        count(*) AS policy_count, sum(premium) AS premium, sum(loss) AS loss
    FROM choices WHERE list_count(chosen) = len(chosen) GROUP BY mask, chosen
),
weighed AS (
    SELECT pockets.*, sign(whole) * (pockets.loss * whole - premium * book.loss) AS excess, abs(whole) AS scale
    FROM pockets, (SELECT sum(premium) AS whole, sum(loss) AS loss FROM described) book
)
SELECT (row_number() OVER (
        ORDER BY excess DESC, line_of_business, product, broker, underwriting_year, region, country, industry, segment
    ))::INT AS position,
    line_of_business, product, broker, underwriting_year, region, country, industry, segment, policy_count,
    premium / 100 AS earned_premium, loss / 100 AS incurred_loss, loss / nullif(premium, 0) AS loss_ratio,
    excess / (100 * scale) AS excess_loss
FROM weighed WHERE excess > 0
QUALIFY position <= 100
