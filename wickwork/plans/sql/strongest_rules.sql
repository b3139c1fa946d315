-- uses: win_rules
SELECT measure,
    row_number()
        OVER (PARTITION BY measure ORDER BY value DESC, antecedent, consequent)::INT AS place,
    antecedent, consequent, confidence, lift, support
FROM (
    SELECT *, unnest(['confidence', 'lift', 'support']) AS measure,
        unnest([confidence, lift, support]) AS value
    FROM win_rules WHERE size <= 3 AND is_sure AND lift > 1
)
QUALIFY place <= 20
