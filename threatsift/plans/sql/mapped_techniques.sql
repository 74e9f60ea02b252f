-- Verdicts with the id, name, tactics and mitigations of their ATT&CK technique.
SELECT *, 'https://attack.mitre.org/techniques/' || mitre_id || '/' AS mitre_url
FROM (VALUES
    ('SQL Injection', 'T1190', 'Exploit Public-Facing Application',
        'Initial Access', 'M1048, M1050, M1030, M1026, M1051, M1016'),
    ('Cross-Site Scripting', 'T1204', 'User Execution',
        'Execution', 'M1040, M1038, M1031, M1021, M1017'),
    ('bypass', 'T1078', 'Valid Accounts',
        'Defense Evasion, Persistence, Privilege Escalation, Initial Access',
        'M1036, M1015, M1013, M1027, M1026, M1017, M1018'),
    ('brute force', 'T1110', 'Brute Force',
        'Credential Access', 'M1036, M1032, M1027, M1018'),
    ('Remote Code Execution', 'T1059', 'Command and Scripting Interpreter',
        'Execution', 'M1047, M1050, M1026, M1042'),
    ('Directory Traversal', 'T1083', 'File and Directory Discovery',
        'Discovery', 'M1049, M1047'),
    ('Denial of Service', 'T1499', 'Network Denial of Service',
        'Impact', 'M1038, M1043, M1037'),
    ('Phishing', 'T1566', 'Phishing',
        'Initial Access', 'M1031, M1021, M1024, M1052'),
    ('Malware Upload', 'T1203', 'Malicious File',
        'Execution', 'M1047, M1050, M1041'),
    ('Privilege Escalation', 'T1068', 'Exploit OS Vulnerability',
        'Privilege Escalation', 'M1038, M1031, M1050')
) techniques (prediction, mitre_id, mitre_technique_name, mitre_tactics, mitre_mitigations_id)
