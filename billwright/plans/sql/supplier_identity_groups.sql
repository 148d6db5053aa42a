WITH RECURSIVE contacts AS (
  SELECT DISTINCT
    array_to_string(regexp_extract_all(lower(supplier_name), '[^' || <<white_space>> || ']+'), ' ') AS seller,
    regexp_replace(supplier_tel, '[^0-9]', '', 'g') AS telephone,
    lower(trim(supplier_email, <<white_space>>)) AS mailbox
  FROM extracted_lines
  WHERE seller NOT IN ('', 'nan', 'none', 'null', 'n/a')
), links AS (
  SELECT a.seller, b.seller AS other FROM contacts a JOIN contacts b USING (telephone) WHERE length(telephone) >= 7
  UNION
  SELECT a.seller, b.seller FROM contacts a JOIN contacts b USING (mailbox) WHERE contains(mailbox, '@')
), reached AS (
  SELECT seller, seller AS other FROM contacts
  UNION
  SELECT reached.seller, links.other FROM reached JOIN links ON links.seller = reached.other
)
SELECT seller AS supplier_name, min(other) AS group_name, count(*) AS group_size FROM reached GROUP BY seller
