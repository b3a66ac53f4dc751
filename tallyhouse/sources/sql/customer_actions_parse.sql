-- Reads the XML with patterns. That is enough for bodies that are either sound or cut off.
WITH sound AS (
    SELECT action_no, body FROM customer_actions
    WHERE regexp_full_match(body, '(?s)\s*<Customer(\s[^>]*)?(/>|>.*</Customer>)\s*')
), places(field, parent, tag, is_attribute) AS (
    VALUES ('tax_id', 'Customer', 'C_TAX_ID', true), ('gender', 'Customer', 'C_GNDR', true),
           ('tier', 'Customer', 'C_TIER', true), ('dob', 'Customer', 'C_DOB', true),
           ('last_name', 'Name', 'C_L_NAME', false), ('first_name', 'Name', 'C_F_NAME', false),
           ('middle_initial', 'Name', 'C_M_NAME', false), ('address_line1', 'Address', 'C_ADLINE1', false),
           ('address_line2', 'Address', 'C_ADLINE2', false), ('postal_code', 'Address', 'C_ZIPCODE', false),
           ('city', 'Address', 'C_CITY', false), ('state_prov', 'Address', 'C_STATE_PROV', false),
           ('country', 'Address', 'C_CTRY', false), ('contact', 'Customer', 'ContactInfo', false),
           ('email1', 'ContactInfo', 'C_PRIM_EMAIL', false), ('email2', 'ContactInfo', 'C_ALT_EMAIL', false),
           ('national_tax_code', 'TaxInfo', 'C_NAT_TX_ID', false), ('local_tax_code', 'TaxInfo', 'C_LCL_TX_ID', false),
           ('account_desc', 'Account', 'CA_NAME', false), ('tax_status', 'Account', 'CA_TAX_ST', true)
    UNION ALL
    SELECT part || n, 'C_PHONE_' || n, part, false
    FROM range(1, 4) phones(n), unnest(['C_CTRY_CODE', 'C_AREA_CODE', 'C_LOCAL', 'C_EXT']) parts(part)
), parents AS (
    SELECT action_no, unnest(['Customer', 'Name', 'Address', 'ContactInfo', 'TaxInfo', 'Account',
                              'C_PHONE_1', 'C_PHONE_2', 'C_PHONE_3']) AS parent, body
    FROM sound
), elements AS (
    SELECT action_no, parent, substr(body, strpos(body, '<' || parent)) AS rest,
           if(split_part(rest, '>', 1) LIKE '%/', split_part(rest, '>', 1), split_part(rest, '</' || parent, 1))
               AS element
    FROM parents WHERE contains(body, '<' || parent)
), raw AS (
    SELECT action_no, field,
           split_part(split_part(element, '>', 1), ' ' || tag || '=', 2) AS quoted,
           CASE WHEN is_attribute THEN if(quoted = '', NULL, split_part(quoted, left(quoted, 1), 2))
                WHEN split_part(element, '<' || tag, 2) LIKE '/>%' THEN ''
                WHEN contains(element, '<' || tag || '>')
                    THEN split_part(split_part(element, '<' || tag || '>', 2), '<', 1)
           END AS text
    FROM elements JOIN places USING (parent)
), decoded AS (
    SELECT action_no, field,
           coalesce(array_to_string(list_transform(regexp_extract_all(text, '&#?\w+;|[^&]+'), lambda piece:
               CASE WHEN piece LIKE '&#x%' THEN chr(('0' || piece[3:-2])::INTEGER)
                    WHEN piece LIKE '&#%' THEN chr(piece[3:-2]::INTEGER)
                    ELSE CASE piece WHEN '&lt;' THEN '<' WHEN '&gt;' THEN '>' WHEN '&amp;' THEN '&'
                                    WHEN '&quot;' THEN '"' WHEN '&apos;' THEN '''' ELSE piece END
               END), ''), '') AS text
    FROM raw WHERE raw.text IS NOT NULL
), fields AS (
    SELECT action_no, map(list(field), list(text)) AS f FROM decoded GROUP BY action_no
), with_phones AS (
    SELECT *, list_transform(['1', '2', '3'], lambda n:
        CASE WHEN f['contact'] IS NULL THEN NULL
             WHEN coalesce(f['C_LOCAL' || n], '') = '' THEN ''
             WHEN coalesce(f['C_AREA_CODE' || n], '') = '' THEN concat(f['C_LOCAL' || n], f['C_EXT' || n])
             WHEN coalesce(f['C_CTRY_CODE' || n], '') = ''
                 THEN concat('(', f['C_AREA_CODE' || n], ') ', f['C_LOCAL' || n], f['C_EXT' || n])
             ELSE concat('+', f['C_CTRY_CODE' || n], ' (', f['C_AREA_CODE' || n], ') ', f['C_LOCAL' || n],
                 f['C_EXT' || n])
        END) AS phones
    FROM fields
)
SELECT action_no, action_no IN (SELECT action_no FROM sound) AS well_formed,
       f['tax_id'] AS tax_id, f['gender'] AS gender, f['tier'] AS tier, f['dob'] AS dob,
       f['last_name'] AS last_name, f['first_name'] AS first_name, f['middle_initial'] AS middle_initial,
       f['address_line1'] AS address_line1, f['address_line2'] AS address_line2, f['postal_code'] AS postal_code,
       f['city'] AS city, f['state_prov'] AS state_prov, f['country'] AS country,
       f['email1'] AS email1, f['email2'] AS email2, phones[1] AS phone1, phones[2] AS phone2, phones[3] AS phone3,
       f['national_tax_code'] AS national_tax_code, f['local_tax_code'] AS local_tax_code,
       f['account_desc'] AS account_desc, f['tax_status'] AS tax_status
FROM customer_actions LEFT JOIN with_phones USING (action_no)
