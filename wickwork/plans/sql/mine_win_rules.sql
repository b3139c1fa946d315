-- uses: win_rules
SELECT antecedent, consequent, confidence, lift, support FROM win_rules
