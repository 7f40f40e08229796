-- String handling on yesterday's snapshot with today's sort codes.
SELECT p.internal_mid, a.settlement_sort_code, p.account_type, p.current_standard_mid_type,
       substr(a.settlement_sort_code, 1, 2) AS sort_code_head,
       contains(p.account_type, 'OUT') AS type_mentions_out,
       starts_with(p.current_standard_mid_type, 'Chain_L') AS is_chain,
       CASE WHEN starts_with(p.current_standard_mid_type, 'Chain_L')
            THEN 'Chain_L' || CAST(TRY_CAST(substr(p.current_standard_mid_type, 8) AS INTEGER) + 1 AS VARCHAR) END
           AS next_chain_label,
       replace(replace('account {id} of type {type}', '{id}', p.internal_mid), '{type}', p.account_type) AS template
FROM account_attributes_previous p LEFT JOIN account_attributes a ON a.internal_mid = p.internal_mid
