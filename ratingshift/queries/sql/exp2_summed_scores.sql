-- uses: exp2_variant_totals
SELECT * EXCLUDE (variant) FROM exp2_variant_totals WHERE variant = 'as_written'
